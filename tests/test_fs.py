"""Commit records and driver-side small tables."""

import os

from kestrel.operators.fs import read_record, write_record
from kestrel.session import small_table


def test_record_commits_once_and_reads_back(spark, scratch):
    path = f"{scratch}/state/round=0001.json"
    assert read_record(spark, path) is None
    assert write_record(spark, path, {"round": 1, "name": "ÉTOILE", "hits": 0})
    assert not write_record(spark, path, {"round": 1, "hits": 5})
    assert read_record(spark, path) == {"round": 1, "name": "ÉTOILE", "hits": 0}
    assert [f for f in os.listdir(f"{scratch}/state") if ".tmp-" in f] == []


def test_small_table_types_nulls_and_empty(spark):
    df = small_table(spark, [(1, "a", None), (2, None, 1.5)], "id bigint, name string, score double")
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("score", "double")]
    assert [tuple(r) for r in df.collect()] == [(1, "a", None), (2, None, 1.5)]
    empty = small_table(spark, [], "id bigint, name string")
    assert empty.dtypes == [("id", "bigint"), ("name", "string")] and empty.count() == 0
