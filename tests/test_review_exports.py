"""Review exports read by column name."""

from __future__ import annotations

from reelhouse.sources.review_tsv import read_review_lines, review_columns


def test_a_review_is_split_once_whatever_is_asked_of_it(spark, tmp_path):
    # Made-up exports with their columns in different orders; one of them lacks the date.
    (tmp_path / "a.tsv").write_text("customer_id\tstar_rating\tproduct_id\treview_date\tproduct_title\n7\t4\tB1\t2004-02-01\tOne\r\n8\t5\n")
    (tmp_path / "b.tsv").write_text("product_title\tproduct_id\tcustomer_id\tstar_rating\nTwo\tB2\t\tmany\n")
    reviews = review_columns(read_review_lines(spark, str(tmp_path)), keep=("file_name",))
    asked = reviews.where("file_name IS NOT NULL AND (star_rating > 3 OR product_id > 'B')")
    assert asked._jdf.queryExecution().optimizedPlan().toString().count("split(line") == 1
    assert sorted(map(tuple, asked.collect()), key=str) == [
        ("a.tsv", "7", "B1", "One", 4, "2004-02-01"),
        ("a.tsv", "8", None, None, 5, None),
        ("b.tsv", None, "B2", "Two", None, None),
    ]
