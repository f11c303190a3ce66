"""Raw files to a loaded warehouse, and every market question against answers worked out by hand.

All titles, clients and ratings are made up for these tests.
"""

from __future__ import annotations

import pytest

from reelhouse.__main__ import main
from reelhouse.operators.block_records import parse_block_lines
from reelhouse.operators.quality import rating_value_repairs
from reelhouse.plans import warehouse
from reelhouse.plans.questions import market_answers

FIRST_BLOCKS = """1:
101,5,2005-12-30
102,4,2005-12-31
2:
101,3,2005-12-31
103,5,2005-12-31
3:
4:
101,4,2004-02-29
"""
SECOND_BLOCKS = """999,2,2005-01-01
5:
102,5,2005-06-01
102,5,2005-06-01
104,x,2005-06-02
105,3
106,2,2005-02-30

77:
101,1,2005-06-03
"""
TITLES = """1,2003,Harbor Lights
2,2003,Salt, Smoke and Rain
3,NULL,Unseen Reel
4,1999,Paper Moons
5,2003,Café Nocturne
6,1999,Harbor Lights
"""
REVIEWS = """customer_id|product_id|product_title|star_rating|review_date
101|B01|Harbor Lights|5|2015-08-31
101|B02|Harbor Lights|4|2015-08-31
201|B03|"Open Quote|5|2015-08-30
201|B04|paper moons|2|2005-12-31
202|B01|Harbor Lights [DVD]|3|2015-08-29
101|B05|Iron Orchard|4|2015-08-31
|B05|Iron Orchard|1|2015-08-28
203||No Id|5|2015-08-27
204|B06|Undated|5|
"""

NUMBERS = {
    "amazon_catalog_size": 6,
    "netflix_catalog_size": 6,
    "catalog_overlap_pct": 200 / 3,
    "platform_rating_gap": -0.6,
    "peak_launch_year": 2003,
    "top_amazon_rater_breadth": 5,
    "top_netflix_rater_breadth": 5,
    "amazon_latest_day_volume": 3,
    "netflix_latest_day_volume": 4,
}
LISTS = {
    "netflix_only_well_rated": [("Café Nocturne", 5), ("Paper Moons", 4), ("Salt, Smoke and Rain", 5)],
    "amazon_only_well_rated": [('"Open Quote', 5), ("Iron Orchard", 4)],
}
RANKINGS = {
    "most_rated_titles": [
        ("Harbor Lights", 5),
        ("Café Nocturne", 3),
        ("Salt, Smoke and Rain", 2),
        ('"Open Quote', 1),
        ("Iron Orchard", 1),
        ("Paper Moons", 1),
        ("paper moons", 1),
    ],
    "top_amazon_raters": [("AMA101", 3), ("AMA201", 2), ("AMA202", 1)],
    "top_netflix_raters": [("NET101", 4), ("NET102", 3), ("NET103", 1), ("NET104", 1)],
    "amazon_latest_day_best": [("Harbor Lights", None), ("Iron Orchard", None)],
    "netflix_latest_day_best": [("Harbor Lights", None), ("Salt, Smoke and Rain", None), ("paper moons", None)],
}


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    for name in ("ratings", "reviews"):
        (folder / name).mkdir()
    (folder / "ratings" / "combined_data_1.txt").write_bytes(FIRST_BLOCKS.encode())
    # Line ends and spaces after the colon differ between deliveries.
    (folder / "ratings" / "combined_data_2.txt").write_bytes(SECOND_BLOCKS.replace(":", ": ").replace("\n", "\r\n").encode())
    (folder / "titles.csv").write_bytes(TITLES.encode("iso-8859-1"))
    (folder / "reviews" / "all.tsv").write_bytes(REVIEWS.replace("|", "\t").encode())
    return str(folder)


@pytest.fixture(scope="module")
def root(spark, raw, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run"))
    titles = warehouse.TitleFile(f"{raw}/titles.csv", encoding="ISO-8859-1")
    warehouse.build_star_schema(spark, f"{raw}/ratings", titles, f"{raw}/reviews", out)
    return out


def test_row_counts(spark, root):
    star = warehouse.read_star(spark, f"{root}/warehouse")
    assert (star.movies.count(), star.dates.count(), star.ratings.count()) == (12, 12, 15)
    report = spark.read.parquet(f"{root}/reports/star_constraint_report").where("violations > 0").collect()
    assert [(r.table_name, r.rule, r.violations) for r in report] == [("ratings", "foreign_key_movies", 1)]


def test_sixteen_answers(spark, root):
    star = warehouse.read_star(spark, f"{root}/warehouse")
    answers = market_answers(star.ratings, star.movies).collect()
    assert {a.question for a in answers} == NUMBERS.keys() | LISTS.keys() | RANKINGS.keys()
    for question, number in NUMBERS.items():
        (answer,) = [a for a in answers if a.question == question]
        assert (answer.place, answer.label, answer.value) == (1, None, pytest.approx(number)), question
    for question, rows in LISTS.items():
        found = [a for a in answers if a.question == question]
        assert sorted((a.label, a.value) for a in found) == rows, question
        assert {a.place for a in found} == {None}
    for question, rows in RANKINGS.items():
        found = sorted((a.place, a.label, a.value) for a in answers if a.question == question)
        assert found == [(i, *row) for i, row in enumerate(rows, 1)], question


def test_command_line_on_a_loaded_warehouse(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr("reelhouse.__main__.build_session", lambda *a, **b: spark)
    out = str(tmp_path / "out")
    assert main(["questions", f"{root}/warehouse", out]) == 0
    assert spark.read.parquet(out).count() == 9 + 5 + 7 + 3 + 4 + 2 + 3
    assert main(["sql", f"{root}/warehouse", "SELECT count(*) AS n FROM ratings WHERE rating IS NULL", out]) == 0
    assert spark.read.parquet(out).first().n == 1


def test_titles_of_both_encodings_agree(spark, raw, tmp_path):
    (tmp_path / "headed.csv").write_bytes(("movie_id,year,title\n" + TITLES).encode())
    files = [
        warehouse.TitleFile(f"{raw}/titles.csv", "ISO-8859-1"),
        warehouse.TitleFile(str(tmp_path / "headed.csv"), header=True),
    ]
    rows = warehouse.extract_title_files(spark, files, str(tmp_path / "out"))
    latin, utf8 = (sorted(map(str, rows.where(f"encoding = '{e}'").drop("encoding").collect())) for e in ("ISO-8859-1", "UTF-8"))
    assert latin == utf8 and len(latin) == 6 and any("Café Nocturne" in row for row in latin)


def test_headers_are_found_in_files_of_many_splits(spark, tmp_path):
    from reelhouse.sources.review_tsv import read_review_tsv

    # Two exports whose columns are in different order.
    orders = (["customer_id", "product_id", "star_rating"], ["star_rating", "customer_id", "product_id"])
    for n, names in enumerate(orders):
        value = {"customer_id": "{i}", "product_id": f"P{n}", "star_rating": "4"}
        lines = ["\t".join(names)] + ["\t".join(value[c] for c in names).format(i=i) for i in range(2000)]
        (tmp_path / f"{n}.tsv").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_review_tsv(spark, str(tmp_path)).select("customer_id", "product_id", "star_rating").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == sorted((str(i), f"P{n}", 4) for i in range(2000) for n in (0, 1))


def test_rating_value_repairs(spark):
    lines = ["1:", "7,5,2005-01-01", "7,4.0,2005-01-01", "7, six ,2005-01-01", "8,six,bad day", "9", "7,0,2005-01-02", "  "]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string")
    got = sorted(map(tuple, rating_value_repairs(parse_block_lines(rows)).collect()))
    assert got == [("f", "", 1, None, 0, 6), ("f", "0", 1, 0.0, 1, 6), ("f", "six", 2, None, 1, 6)]
