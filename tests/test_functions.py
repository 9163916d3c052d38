"""Column functions on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklake.functions.experiments import experiment_arm, experiments_to_map
from clicklake.functions.identity import event_unique_id
from clicklake.functions.keys import decode_object_key, is_staging_key
from clicklake.functions.spm import split_spm


def test_spm_segments_missing_and_empty(spark):
    df = spark.createDataFrame([("a",), ("a.b",), ("a.b.",), ("a.b.c.d",), (None,)], "spm string")
    got = {r.spm: (r.page, r.module, r.item) for r in df.select("spm", *split_spm(F.col("spm"))).collect()}
    assert got == {
        "a": ("a", None, None),
        "a.b": ("a", "b", None),
        "a.b.": ("a", "b", ""),
        "a.b.c.d": ("a", "b", "c"),
        None: (None, None, None),
    }


def test_unique_id_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([("d1", "exposure", 5, "P.M"), (None, "exposure", 5, "P.M")],
                               "d string, t string, ts bigint, spm string")
    rows = df.select(event_unique_id(F.col("d"), F.col("t"), F.col("ts"), F.col("spm")).alias("u")).collect()
    import hashlib

    assert rows[0].u == hashlib.md5(b"d1exposure5P.M").hexdigest()
    assert rows[1].u is None


def test_object_keys_decode_like_a_path_unquote(spark):
    keys = ["d%3D1/a+b", "a%zz", "x/.hive-staging/y", "caf%C3%A9", "100%"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", decode_object_key(F.col("k")).alias("d"), is_staging_key(F.col("k")).alias("s")).collect()
    got = {r.k: (r.d, r.s) for r in rows}
    assert got["d%3D1/a+b"] == ("d=1/a+b", False)
    assert got["a%zz"] == ("a%zz", False)
    assert got["x/.hive-staging/y"][1] is True
    assert got["caf%C3%A9"][0] == "café"
    assert got["100%"][0] == "100%"


def test_experiment_map_drops_null_ids_and_keeps_last_repeat(spark):
    df = spark.createDataFrame(
        [([(2, 1), (3, 1), (4, None), (6, 5)],), ([],), (None,)],
        "e array<struct<group_id:int, experiment_id:int>>",
    )
    rows = df.select(experiments_to_map(F.col("e")).alias("m")).collect()
    assert rows[0].m == {1: 3, 5: 6}
    assert rows[1].m == {}
    assert rows[2].m is None


def test_experiment_arms(spark):
    df = spark.createDataFrame([(12, 34), (12, -1), (12, 35), (7, 34), (None, 34), (12, None)],
                               "exp_id int, g int")
    arms = [r.a for r in df.select(experiment_arm(F.col("exp_id"), F.col("g")).alias("a")).collect()]
    assert arms == ["treatment", "control", None, "others", None, None]
