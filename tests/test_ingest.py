from kestrel.plans.ingest import text_tables_ingest, typed_lines
from kestrel.sources.rating_lines import good_ratings, parse_rating_lines
from tests.conftest import rows

SCHEMA = "file_name string, line_no bigint, value string"

# Made-up lines, some deliberately broken: kind, line, whether it is kept.
LINES = [
    ("people", '1,"A, b",9,3', False), ("people", " 2 ,,30, 4\r", True), ("people", "id,name,age,friends", False),
    ("weather", "ST,20240101,TMAX,-1.5", True), ("weather", "ST,20240101,TMAX", False), ("purchases", "1,2,3.50,more", True),
    ("purchases", "1,2,.5", False), ("adjacency", "7", True), ("adjacency", " 7  8 9 ", True), ("adjacency", "7 x", False),
    ("adjacency", "", False), ("vertex_names", '5 "A/B"', True), ("vertex_names", "5", False), ("points", "1,-2.25", True),
    ("book", "", True),
]


def test_lines_of_each_kind(spark):
    for kind, value, kept in LINES:
        line = spark.createDataFrame([(f"in/{kind}-01.csv", 1, value)], SCHEMA)
        assert typed_lines(line, kind).count() == int(kept), (kind, value)
    pair = spark.createDataFrame([("a-1.item", 1, "3|Name|x"), ("a-1.dat", 2, "4::Other::x"), ("a-1.dat", 3, "4|Other")], SCHEMA)
    assert rows(typed_lines(pair, "catalogue")) == [(1, 3, "Name"), (2, 4, "Other")]


def test_all_tables_are_reported(spark, data_root):
    got = {r.table_name: (r.rows_read, r.rows_kept) for r in text_tables_ingest(spark, f"{data_root}/sf0.001").collect()}
    assert len(got) == 9
    assert got["book"][0] == got["book"][1] > 0
    assert all(0 < kept <= read for name, (read, kept) in got.items() if name != "book")


def test_times_beyond_a_timestamp_are_null(spark):
    values = ["1::2::3::99999999999999", "1::2::3::1700000000000000", "1::2::3::1700000000"]  # made up: seconds gone wrong
    lines = spark.createDataFrame([("x.dat", k, v) for k, v in enumerate(values)], SCHEMA)
    assert [r.rated_at is None for r in good_ratings(parse_rating_lines(lines)).orderBy("line_no").collect()] == [True, True, False]
