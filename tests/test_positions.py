"""Global and per-group positions equal a plain row_number, with hot groups and many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rangekit.operators.positions import ordinal, prior_max


def _table(spark):
    # A third of the rows share one group; the rest spread over many small groups.
    return spark.range(0, 30000).select(
        F.col("id").alias("row_pos"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("g"),
        (F.col("id") * 7919 % 10007).alias("v"))


def test_ordinal_matches_row_number(spark):
    df = _table(spark)
    got = {r.row_pos: r.pos for r in ordinal(df, ["v", "row_pos"]).collect()}
    want = {r.row_pos: r.pos for r in df.select("row_pos", F.row_number().over(Window.orderBy("v", "row_pos")).alias("pos")).collect()}
    assert got == want
    got = {r.row_pos: r.pos for r in ordinal(df, ["v", "row_pos"], partition_by=["g"]).collect()}
    w = Window.partitionBy("g").orderBy("v", "row_pos")
    want = {r.row_pos: r.pos for r in df.select("row_pos", F.row_number().over(w).alias("pos")).collect()}
    assert got == want


def test_positions_in_a_file_number_the_rows_with_one_shuffle(spark):
    df = _table(spark).repartition(7)
    w = Window.partitionBy("g").orderBy("row_pos")
    want = {r.row_pos: r.pos for r in df.select("row_pos", F.row_number().over(w).alias("pos")).collect()}
    numbered = ordinal(df, ["row_pos"], ["g"], position="row_pos")
    assert {r.row_pos: r.pos for r in numbered.collect()} == want
    (end,) = ordinal(df, ["row_pos"], position="row_pos").agg(F.count_if(F.col("pos") == F.col("row_pos") + 1)).first()
    assert end == 30000


def test_numbered_rows_stay_where_the_window_left_them(spark):
    df = _table(spark).repartition(7).withColumn("g", F.when(F.col("g") != "5", F.col("g")))
    w = Window.partitionBy("g").orderBy("row_pos")
    want = {tuple(r) for r in df.select("*", F.row_number().over(w).alias("pos")).collect()}
    numbered = ordinal(df, ["row_pos"], ["g"], position="row_pos")
    assert {tuple(r) for r in numbered.collect()} == want
    joined = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    rows = [line for line in joined.splitlines() if "Exchange hashpartitioning" in line and "_part" in line]
    assert len(rows) == 2  # one for each side of the join; Spark reuses the second


def test_prior_max_matches_window(spark):
    df = _table(spark).withColumn("v", F.when(F.col("row_pos") % 11 == 0, F.lit(None)).otherwise(F.col("v")))
    got = {r.row_pos: r.prior_max for r in prior_max(df, "v", ["row_pos"], partition_by=["g"]).collect()}
    w = Window.partitionBy("g").orderBy("row_pos").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.row_pos: r.m for r in df.select("row_pos", F.max("v").over(w).alias("m")).collect()}
    assert got == want
    assert {r.row_pos: r.prior_max for r in prior_max(df, "v", ["row_pos"], ["g"], position="row_pos").collect()} == want
