import datetime as dt

from kestrel.sources.rating_lines import (
    GOOD_SCHEMA,
    REJECT_SCHEMA,
    good_ratings,
    parse_rating_lines,
    rejected_lines,
    write_parsed_lines,
)
from tests.conftest import rows

# Made-up raw lines covering each delimiter style and each kind of dirt.
LINES = [
    ("a.data", "1\t2\t5\t1700000000"),
    ("a.data", "1\t3\t4\t1700000000\r"),
    ("a.data", ""),
    ("a.data", "\r"),
    ("a.data", "1\t2"),
    ("a.data", "user id\titem id\trating\ttimestamp"),
    ("a.data", "1\t2\t6\t1700000000"),
    ("a.data", "1\t2\t4.5\t1700000000\textra"),
    ("b.dat", "7::8::3"),
    ("b.dat", "7::8x::3::1"),
    ("b.dat", "7::8::0::1"),
    ("b.dat", "7::8::3::12a"),
    ("c.txt", "  9   10  1  1700000000"),
    ("c.txt", "   "),
    ("c.txt", "9 10 -1 5"),
]


def parsed(spark):
    df = spark.createDataFrame([(f, i, v) for i, (f, v) in enumerate(LINES)], "file_name string, line_no long, value string")
    return parse_rating_lines(df)


def test_good_and_bad_lines_cover_input(spark):
    p = parsed(spark)
    good = rows(good_ratings(p), "line_no", "user_id", "item_id", "rating", "rated_at")
    bad = dict(rows(rejected_lines(p), "line_no", "reason"))
    assert len(good) + len(bad) == len(LINES)
    ts = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert (0, 1, 2, 5.0, ts) in good and (1, 1, 3, 4.0, ts) in good
    assert (7, 1, 2, 4.5, ts) in good and (8, 7, 8, 3.0, None) in good and (12, 9, 10, 1.0, ts) in good
    assert bad == {
        2: "blank", 3: "blank", 4: "too_few_fields", 5: "not_numeric", 6: "rating_out_of_range",
        9: "not_numeric", 10: "rating_out_of_range", 11: "not_numeric", 13: "blank", 14: "rating_out_of_range",
    }


def test_rejects_keep_value_as_stored(spark):
    bad = {r["line_no"]: r["value"] for r in rejected_lines(parsed(spark)).collect()}
    assert bad[3] == "\r" and bad[13] == "   "


def test_one_pass_write_splits_lines_into_both_tables(spark, scratch):
    df = spark.createDataFrame([(f, i, v) for i, (f, v) in enumerate(LINES)], "file_name string, line_no long, value string")
    good_path, bad_path = write_parsed_lines(df, f"{scratch}/lines")
    good = spark.read.schema(GOOD_SCHEMA).parquet(good_path)
    bad = spark.read.schema(REJECT_SCHEMA).parquet(bad_path)
    p = parsed(spark)
    assert sorted(rows(good), key=str) == sorted(rows(good_ratings(p)), key=str)
    assert sorted(rows(bad), key=str) == sorted(rows(rejected_lines(p)), key=str)
    clean = spark.createDataFrame([("a.data", 1, "1\t2\t5")], "file_name string, line_no long, value string")
    _, none_bad = write_parsed_lines(clean, f"{scratch}/clean")
    assert spark.read.schema(REJECT_SCHEMA).parquet(none_bad).count() == 0
