"""The block forward fill and raw line numbering do not depend on splits or buckets."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.operators.block_records import bucket_carry, fill_movie_ids, parse_block_lines
from reelhouse.plans.reference import reference_sql
from reelhouse.sources.block_text import read_block_files
from reelhouse.sources.landing import read_landing
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import landing_folder


def sequential_parse(files: dict[str, list[str]]) -> list[tuple]:
    """Plain Python restatement: walk each file top to bottom, remembering the last header."""
    out = []
    for name, lines in files.items():
        movie = None
        for no, raw in enumerate(lines, start=1):
            text = raw[:-1] if raw.endswith("\r") else raw
            trimmed = text.strip(" ")
            if trimmed.endswith(":"):
                movie = trimmed.replace(":", "").strip(" ")
                continue
            parts = text.split(",")
            fields = [(parts[i].strip(" ") if i < len(parts) else "") or None for i in range(3)]
            out.append((name, no, movie, fields[0], fields[2]))
    return out


def test_tiny_buckets_match_reference(spark):
    folder = landing_folder("odd")
    lines = read_landing(spark, folder, "block_lines")
    # Four lines per bucket and three buckets per group exercise both carry levels.
    records = parse_block_lines(lines, lines_per_bucket=4)
    got = records.select("file_name", "line_no", "movie_id", "client_id", "rating", "rating_date").collect()
    sql = reference_sql("block_rating_fact").rsplit("SELECT * FROM block_fact", 1)[0]
    want = duckdb_over(folder).execute(
        sql + "SELECT file_name, line_no, movie_id, client_id, rating, rating_date FROM block_records"
    ).fetchall()
    assert_same_rows(got, want, "tiny buckets")


def test_carry_levels(spark):
    rows = [("f", i, f"{i}:" if i in (2, 40) else "1,5,2005-01-01") for i in range(1, 61)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    filled = fill_movie_ids(lines, lines_per_bucket=3).where("not is_header").select("line_no", "movie_id")
    expected = [(i, None if i < 2 else ("2" if i < 40 else "40")) for i in range(1, 61) if i not in (2, 40)]
    assert sorted(tuple(r) for r in filled.collect()) == expected
    marked = lines.selectExpr("file_name", "line_no", "line", "cast(null as string) as header_id", "false as is_header", "floor(line_no / 3) as bucket")
    assert bucket_carry(marked).where("carry_id is not null").count() == 0


def test_record_lines_are_not_sorted(spark, capsys):
    lines = spark.createDataFrame([("f", 1, "1:"), ("f", 2, "7,5,2005-01-01")], "file_name string, line_no long, line string")
    records = parse_block_lines(lines).where("try_cast(rating_date AS date) IS NOT NULL")
    assert [(r.movie_id, r.client_id) for r in records.collect()] == [("1", "7")]
    records.explain()
    plan = capsys.readouterr().out
    # Up to the join the lines are only read and dealt out; the filter on a parsed field stays above it.
    side = plan[plan.index("ShuffledHashJoin"):].split("\n")[1:]
    side = side[: next(i for i, row in enumerate(side) if "Scan" in row) + 1]
    assert not any(word in row for row in side for word in ("Sort", "Window", "split("))


def _write_files(folder: str, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(line + "\n" for line in lines))


def test_raw_files_any_split_size(spark, tmp_path):
    # Made-up rating files: CRLF endings, a record before the first header,
    # a header with spaces, blank lines and a file that is not a rating file.
    files = {
        "combined_data_1.txt": ["1:\r", "101,5,2005-12-30\r", "102,4,2005-12-31\r", "2:\r", "101,3,2005-12-31\r"] * 40,
        "combined_data_2.txt": ["999,2,2005-01-01", " 5: ", "102,5,2005-06-01", "", "104,x,2005-06-02", "105,3"] * 60,
    }
    _write_files(str(tmp_path), files)
    with open(os.path.join(str(tmp_path), "notes.txt"), "w") as handle:
        handle.write("7:\n1,1,2001-01-01\n")
    expected = sequential_parse(files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        lines = read_block_files(spark, str(tmp_path))
        numbered = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
        assert numbered == sorted(
            (name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)
        )
        parsed = parse_block_lines(lines, lines_per_bucket=7).select(
            "file_name", "line_no", "movie_id", "client_id", "rating_date"
        )
        assert sorted(tuple(r) for r in parsed.collect()) == sorted(expected, key=lambda r: (r[0], r[1]))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


line_kinds = st.one_of(
    st.integers(1, 30).map(lambda m: f"{m}:"),
    st.integers(1, 30).map(lambda m: f" {m}: "),
    st.tuples(st.integers(1, 99), st.sampled_from(["1", "5", "x", "", "4.5"])).map(lambda t: f"{t[0]},{t[1]},2005-01-02"),
    st.just(""),
    st.just("7,3"),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    files=st.dictionaries(
        st.sampled_from(["a.txt", "b.txt", "c.txt"]), st.lists(line_kinds, min_size=1, max_size=40), min_size=1
    ),
    bucket=st.integers(1, 9),
)
def test_property_matches_sequential(spark, files, bucket):
    rows = [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = parse_block_lines(lines, lines_per_bucket=bucket).select(
        "file_name", "line_no", "movie_id", "client_id", "rating_date"
    )
    assert sorted(tuple(r) for r in parsed.collect()) == sorted(sequential_parse(files), key=lambda r: (r[0], r[1]))


def test_a_record_is_split_once_whatever_is_asked_of_it(spark):
    lines = spark.createDataFrame([("a.txt", 1, "7:"), ("a.txt", 2, "5,4,2004-02-01")], "file_name string, line_no long, line string")
    asked = parse_block_lines(lines).where("client_id IS NOT NULL AND rating_date > '2004' AND rating > 3")
    assert asked._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [(r.movie_id, r.client_id, r.rating) for r in asked.collect()] == [("7", "5", 4.0)]
