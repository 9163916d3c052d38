"""Lake tables: partition registration, static day overwrite, serving loads."""

from __future__ import annotations

import pytest

from clicklake import schemas


def test_empty_object_id_survives_parquet(spark, scratch):
    row = {c: None for c in schemas.FACT_COLUMNS}
    row["item_obj_id"] = ""
    spark.createDataFrame([row], schemas.FACT_SCHEMA).write.parquet(scratch + "/t")
    assert spark.read.parquet(scratch + "/t").first().item_obj_id == ""
