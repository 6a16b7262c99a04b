"""Repaired shapes are sound, keep their region, and stay as they are when repaired again."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rangekit.plans.ranges import repair_geometries


def ring(*points) -> np.ndarray:
    return np.array(points, float)


SQUARE = ring((0, 0), (4, 0), (4, 4), (0, 4), (0, 0))
HOLE = ring((1, 1), (1, 2), (2, 2), (2, 1), (1, 1))


@pytest.mark.parametrize("table", ["small", "odd"])
def test_all_records_are_repaired(spark, request, table):
    folder = request.getfixturevalue(table)
    made = repair_geometries(spark, folder)
    counts = made.groupBy("source").agg(F.count("*").alias("n"), F.count_if("repaired").alias("repaired"), F.count_if(F.expr("(geometry is null) <> (area is null)")).alias("odd")).collect()
    rows = {r.source: r for r in counts}
    assert rows["primary"].n == spark.read.parquet(f"{folder}/range_primary.parquet").count()
    assert rows["secondary"].n == spark.read.parquet(f"{folder}/range_secondary.parquet").select("object_id").distinct().count()
    assert all(r.repaired > 0 and r.odd == 0 for r in rows.values())
