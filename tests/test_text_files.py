"""Text-file readers: exact round trips of the tables through their text formats, and odd lines."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kestrel.sources import read_table
from kestrel.sources import text_files as tf
from tests.conftest import rows


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def write_text(df, path, order, parts=3):
    """Write one line per row, ordered, across several part files in path order."""
    (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("value")
        .write.text(path)
    )
    return path


def test_people_round_trip(spark, root, scratch):
    people = read_table(spark, root, "people").filter(
        ~F.col("name").contains(",") | F.col("name").isNull()
    ).filter(F.col("name").isNotNull() & F.col("num_friends").isNotNull())
    line = F.concat_ws(",", "person_id", "name", "age", "num_friends").alias("value")
    path = write_text(people.select("person_id", line), f"{scratch}/people", ["person_id"])
    got = tf.read_people(spark, path)
    assert got.schema == people.schema
    assert sorted(rows(got)) == sorted(rows(people))


def test_purchases_round_trip_keeps_exact_prices(spark, root, scratch):
    purchases = read_table(spark, root, "purchases").filter(F.col("price").isNotNull())
    line = F.concat_ws(",", "customer_id", "item_id", F.col("price").cast("string")).alias("value")
    path = write_text(purchases.select("customer_id", "item_id", line), f"{scratch}/p", ["customer_id", "item_id"])
    got = tf.read_purchases(spark, path)
    assert dict(got.dtypes)["price"] == "decimal(18,2)"
    assert sorted(rows(got)) == sorted(rows(purchases))


def test_adjacency_round_trip_numbers_lines_in_file_order(spark, root, scratch):
    adj = read_table(spark, root, "adjacency")
    line = F.concat_ws(" ", F.col("vertex_id").cast("string"), F.array_join("neighbors", " "))
    path = write_text(adj.select("line_no", line.alias("value")), f"{scratch}/adj", ["line_no"])
    got = tf.read_adjacency(spark, path)
    assert len(os.listdir(path)) > 2
    want = adj.orderBy("line_no").collect()
    have = got.orderBy("line_no").collect()
    assert [(r.vertex_id, r.neighbors) for r in have] == [(r.vertex_id, r.neighbors) for r in want]
    assert [r.line_no for r in have] == list(range(1, len(want) + 1))


def test_vertex_names_round_trip(spark, root, scratch):
    names = read_table(spark, root, "vertex_names").filter(~F.col("name").contains('"'))
    line = F.concat(F.col("vertex_id").cast("string"), F.lit(' "'), "name", F.lit('"'))
    path = write_text(names.select("line_no", line.alias("value")), f"{scratch}/names", ["line_no"])
    got = tf.read_vertex_names(spark, path).orderBy("line_no")
    want = names.orderBy("line_no")
    assert rows(got, "vertex_id", "name") == rows(want, "vertex_id", "name")


def test_points_round_trip_label_first(spark, root, scratch):
    points = read_table(spark, root, "points")
    line = F.concat_ws(",", F.col("label").cast("string"), F.col("x").cast("string"))
    path = write_text(points.select("point_id", line.alias("value")), f"{scratch}/pts", ["point_id"])
    got = tf.read_points(spark, path).orderBy("point_id")
    assert rows(got, "label", "x") == rows(points.orderBy("point_id"), "label", "x")


def test_book_round_trip_keeps_blank_lines(spark, root, scratch):
    book = read_table(spark, root, "book_lines").filter(~F.col("value").rlike("[\\r\\n]"))
    path = write_text(book, f"{scratch}/book", ["line_no"])
    got = tf.read_book(spark, path).orderBy("line_no")
    assert [r.value for r in got.collect()] == [r.value for r in book.orderBy("line_no").collect()]


def test_ratings_round_trip_in_both_separators(spark, root, scratch):
    ratings = read_table(spark, root, "ratings").filter(F.col("rating").isNotNull()).select(
        "user_id", "item_id", "rating", "rated_at"
    )
    epoch = F.unix_timestamp("rated_at").cast("string")
    fields = [F.col("user_id").cast("string"), F.col("item_id").cast("string"),
              F.col("rating").cast("int").cast("string"), epoch]
    for sep, out in [("\t", "tab"), ("::", "colons")]:
        line = F.concat_ws(sep, *fields).alias("value")
        path = write_text(ratings.select("user_id", "item_id", line), f"{scratch}/{out}", ["user_id", "item_id"])
        got = tf.read_ratings(spark, path, sep="whitespace" if sep == "\t" else sep)
        assert sorted(rows(got, "user_id", "item_id", "rating", "rated_at"), key=str) == sorted(
            rows(ratings), key=str
        )
        assert got.filter(F.col("loaded_at").isNull()).count() == 0


def test_readings_round_trip(spark, root, scratch):
    readings = read_table(spark, root, "readings").filter(F.col("value").isNotNull())
    cols = [F.col("station_id"), F.date_format("obs_date", "yyyyMMdd"), F.col("element"),
            F.col("value").cast("string")]
    cols += [F.coalesce(F.col(c), F.lit("")) for c in ["m_flag", "q_flag", "s_flag", "obs_time"]]
    clean = readings.filter(~F.col("element").rlike("^\\s|\\s$"))
    path = write_text(clean.select("station_id", "obs_date", F.concat_ws(",", *cols).alias("value")),
                      f"{scratch}/weather", ["station_id", "obs_date"])
    got = tf.read_readings(spark, path)
    assert sorted(rows(got), key=str) == sorted(rows(clean), key=str)


def write_bytes(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_odd_lines(spark, scratch):
    # Made-up catalogue lines: CRLF ends, a blank line, an undecodable byte, a repeated id.
    catalogue = write_bytes(
        f"{scratch}/items.txt",
        b"1|Toy Story (1995)|01-Jan-1995||http://x.invalid/1|0|0|0|1|1|1|0|0|0|0|0|0|0|0|0|0|0|0|0\r\n"
        b"\r\n"
        b"2|Caf\xe9 Noir (1990)|||| 0|0|0|0|0|0|0|0|0|0|1|0|0|0|0|0|0|0|0\n"
        b"1|Toy Story, again (1995)|bad date||\n",
    )
    got = tf.read_titles(spark, catalogue).orderBy("line_no").collect()
    assert [(r.item_id, r.line_no) for r in got] == [(1, 1), (2, 3), (1, 4)]
    assert got[0].name == "Toy Story (1995)"
    assert got[0].genres == ["Animation", "Children's", "Comedy"]
    assert str(got[0].released) == "1995-01-01"
    assert got[1].name == "Caf Noir (1990)"
    assert got[1].genres == ["Film-Noir"] and got[1].url is None
    assert got[2].released is None and got[2].genres == []

    # Made-up "::" catalogue with a genre list.
    dat = write_bytes(f"{scratch}/movies.dat", b"7::Heat (1995)::Action|Crime|Thriller\n8::Empty (2000)::\n")
    got = tf.read_titles(spark, dat, sep="::").orderBy("line_no").collect()
    assert got[0].genres == ["Action", "Crime", "Thriller"] and got[1].genres == []

    # A bare vertex id has an empty neighbour list; runs of spaces and tabs separate.
    adj = write_bytes(f"{scratch}/graph.txt", b"5 1  2\t3 \r\n9\n\n   \n4 4\n")
    got = tf.read_adjacency(spark, adj).orderBy("line_no").collect()
    assert [(r.vertex_id, r.neighbors, r.line_no) for r in got] == [
        (5, [1, 2, 3], 1), (9, [], 2), (4, [4], 5)
    ]

    # Three-field rating lines have no time; a fifth field is ignored.
    rl = write_bytes(f"{scratch}/r.data", b"1\t2\t3\n4\t5\t1\t100\textra\n")
    got = sorted(rows(tf.read_ratings(spark, rl), "user_id", "item_id", "rating", "rated_at"), key=str)
    assert got[0][:3] == (1, 2, 3.0) and got[0][3] is None
    assert got[1][:3] == (4, 5, 1.0) and got[1][3] is not None

    # Raw lines keep blanks, lose CR line ends and number across files in path order.
    os.makedirs(f"{scratch}/in")
    write_bytes(f"{scratch}/in/a.data", b"x\r\n\r\ny\n")
    write_bytes(f"{scratch}/in/b.dat", b"z")
    got = tf.read_lines(spark, f"{scratch}/in").orderBy("line_no").collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.value) for r in got] == [
        ("a.data", 1, "x"), ("a.data", 2, ""), ("a.data", 3, "y"), ("b.dat", 4, "z")
    ]


def test_malformed_field_fails_the_query_that_reads_it(spark, scratch):
    path = write_bytes(f"{scratch}/people.csv", b"0,Will,33,385\n1,Jean,old,2\n")
    people = tf.read_people(spark, path)
    assert people.select("person_id", "name").count() == 2
    with pytest.raises(Exception):
        people.select("age").collect()


def test_ingest_writes_tables_every_job_can_read(spark, root, scratch):
    adj = read_table(spark, root, "adjacency")
    line = F.concat_ws(" ", F.col("vertex_id").cast("string"), F.array_join("neighbors", " "))
    src = write_text(adj.select("line_no", line.alias("value")), f"{scratch}/graph", ["line_no"])
    out = f"{scratch}/tables"
    written = tf.ingest_text_tables(spark, {"adjacency": src}, out)
    back = read_table(spark, out, "adjacency")
    assert written == {"adjacency": f"{out}/adjacency.parquet"}
    assert back.count() == adj.count()
    with pytest.raises(AnalysisException):
        read_table(spark, out, "people").count()


def test_line_numbers_without_broadcasting_the_split_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(tf, "SPLITS_BROADCAST_ROWS", 0)
    os.makedirs(f"{scratch}/in")
    write_bytes(f"{scratch}/in/a.txt", b"1 2\n3 4\n")
    write_bytes(f"{scratch}/in/b.txt", b"5 6\n")
    got = tf.read_adjacency(spark, f"{scratch}/in").orderBy("line_no").collect()
    assert [(r.vertex_id, r.neighbors, r.line_no) for r in got] == [(1, [2], 1), (3, [4], 2), (5, [6], 3)]
