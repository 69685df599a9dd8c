from pyspark.sql import functions as F

from kestrel.functions.hashing import keyed_unit_hash


def ordered(df):
    return df.orderBy("loaded_at")


def test_keyed_hash_matches_definition(spark):
    import hashlib

    df = spark.createDataFrame([(17,), (0,), (123456,)], "point_id long")
    got = {r[0]: r[1] for r in df.select("point_id", keyed_unit_hash(F.col("point_id"), 42)).collect()}
    for k, h in got.items():
        assert h == int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32
