"""Run the warehouse from the command line.

    python -m reelhouse list
    python -m reelhouse job most_rated_titles /data/landing /data/out/most_rated_titles
    python -m reelhouse build /raw/ratings /raw/movie_titles.csv /raw/reviews /data/run --encoding ISO-8859-1
    python -m reelhouse questions /data/run/warehouse /data/out/questions
    python -m reelhouse sql /data/run/warehouse "SELECT count(*) AS n FROM ratings" /data/out/n

``questions`` and ``sql`` read the tables that an earlier ``build`` loaded. On a cluster, submit
this module with spark-submit; the master and resources come from the submission.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelhouse import jobs
from reelhouse.plans import questions, warehouse
from reelhouse.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m reelhouse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    job = commands.add_parser("job", help="run one job over a folder of landing tables")
    job.add_argument("name", choices=sorted(available_jobs()), metavar="name")
    job.add_argument("landing", help="folder holding <table>.parquet landing tables")
    build = commands.add_parser("build", help="raw files to a loaded warehouse under <root>/warehouse")
    for name in ("ratings", "titles", "reviews", "root"):
        build.add_argument(name)
    build.add_argument("--encoding", default="UTF-8", help="of the title file")
    build.add_argument("--header", action="store_true", help="the title file starts with a header line")
    report = commands.add_parser("questions", help="answer the market questions on a loaded warehouse")
    report.add_argument("warehouse")
    sql = commands.add_parser("sql", help="run a statement over movies, dates and ratings of a loaded warehouse")
    sql.add_argument("warehouse")
    sql.add_argument("statement")
    for command in (job, report, sql):
        command.add_argument("output", help="where to write the result as Parquet (replaced)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(available_jobs())))
        return 0
    spark = build_session(args.master, app_name=f"reelhouse-{args.command}")
    if args.command == "build":
        titles = warehouse.TitleFile(args.titles, args.encoding, args.header)
        warehouse.build_star_schema(spark, args.ratings, titles, args.reviews, args.root)
        print(f"loaded {args.root}/warehouse")
        return 0
    if args.command == "job":
        result = available_jobs()[args.name](spark, args.landing)
    else:
        star = warehouse.read_star(spark, args.warehouse)
        if args.command == "questions":
            result = questions.market_answers(star.ratings, star.movies)
        else:
            result = warehouse.run_sql(spark, args.statement, star)
    result.write.mode("overwrite").parquet(args.output)
    print(f"wrote {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
