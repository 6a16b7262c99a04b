"""Dense 1-based positions over a global order, computed without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  Here each row gets a
*bucket*, and buckets are ordered like the rows, so a position is the row's ``row_number`` inside
its bucket plus the rows of all earlier buckets.

Where the order rests on a position in a file (``position``), a bucket is a stretch of that file,
and nothing runs while the plan is built.  For other orders the buckets lie between boundary keys,
quantiles of a small seeded sample (a few thousand keys at most, collected once).  Either way the
bucket depends on the data only, so every branch of the plan that recomputes it agrees.

The length of a bucket is read off its last row, taken with all its columns: both branches of the
plan then read the same columns in the same order, and Spark shuffles and sorts the rows once.
Group and bucket travel as one struct, ``_part``: structs with nulls in the same places are equal, so
the join with the earlier buckets finds the rows where the window left them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_BUCKET = 20
# File positions that share a bucket.
BUCKET_POSITIONS = 16384


def _as_cols(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _columns(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def _with_bucket(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", F.struct(*sort_cols))
    if buckets <= 1:
        return keyed.withColumn("_bucket", F.lit(0)).drop("_key")
    total = df.count()
    fraction = min(1.0, SAMPLES_PER_BUCKET * buckets / max(total, 1))
    # The sample is the boundary source: about SAMPLES_PER_BUCKET keys for each bucket.
    sample = [r._key for r in keyed.select("_key").sample(False, fraction, seed=17).orderBy("_key").collect()]
    if len(sample) < 2:
        return keyed.withColumn("_bucket", F.lit(0)).drop("_key")
    step = len(sample) / buckets
    bounds = []
    for i in range(1, buckets):
        b = sample[min(len(sample) - 1, int(i * step))]
        if not bounds or b != bounds[-1]:
            bounds.append(b)
    key_type = keyed.schema["_key"].dataType
    def literal(b) -> Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(b, key_type.fields)])

    def bucket(first: int, end: int) -> Column:
        """Binary search: how many boundaries lie below the key, known to be from ``first`` to ``end``."""
        if first == end:
            return F.lit(first)
        middle = (first + end) // 2
        return F.when(F.col("_key") > literal(bounds[middle]), bucket(middle + 1, end)).otherwise(bucket(first, middle))

    return keyed.withColumn("_bucket", bucket(0, len(bounds))).drop("_key")


def _numbered(df: DataFrame, order: Sequence, groups: list[str], position: str | None, marks: dict[str, Callable]) -> tuple[DataFrame, DataFrame]:
    """Rows with ``_part``, ``_idx`` (their number in it) and the window columns ``marks``, and the last row of each bucket."""
    if position is None:
        t = _with_bucket(df, _as_cols(groups) + _as_cols(order))
    else:
        lead = list(order)[:list(order).index(position)]
        t = df.withColumn("_bucket", F.struct(*lead, F.floor(F.col(position) / F.lit(BUCKET_POSITIONS)).alias("_stretch")))
    t = t.withColumn("_part", F.struct(*groups, "_bucket")).drop("_bucket")
    local = Window.partitionBy("_part").orderBy(*_as_cols(order))
    t = t.select("*", F.row_number().over(local).alias("_idx"), *[m(local).alias(k) for k, m in marks.items()]).drop(*groups)
    last = t.groupBy("_part").agg(F.max_by(F.struct(*_columns(t)), "_idx").alias("_last"))
    return t, last


def _with_earlier(t: DataFrame, last: DataFrame, groups: list[str], earlier: Column) -> DataFrame:
    """Add ``_before``: the aggregate ``earlier`` of the last rows of all earlier buckets of the group."""
    before = Window.partitionBy(*[F.col("_part")[g] for g in groups]).orderBy(F.col("_part")["_bucket"]).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = last.select(F.col("_part").alias("_of_part"), earlier.over(before).alias("_before"))
    return t.join(per_bucket, t["_part"] == F.col("_of_part")).withColumns({g: F.col("_part")[g] for g in groups}).drop("_part", "_of_part")


def ordinal(df: DataFrame, order: Sequence, partition_by: Sequence[str] = (), name: str = "pos", position: str | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row by ``order`` within its ``partition_by`` group.

    ``order`` should make rows unique within a group; ties get distinct but arbitrary positions.
    ``position`` names the column of ``order`` that holds a position in a file, which few rows share.
    """
    groups = list(partition_by)
    t, last = _numbered(df, order, groups, position, {})
    out = _with_earlier(t, last, groups, F.sum("_last._idx"))
    return out.withColumn(name, F.coalesce("_before", F.lit(0)) + F.col("_idx")).select(*_columns(df), name)


def prior_max(df: DataFrame, value: str, order: Sequence, partition_by: Sequence[str] = (),
              name: str = "prior_max", position: str | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over rows strictly before each row in ``order``.

    A window runs inside each (group, bucket), and the mark at the end of each bucket is carried
    on to the next.  Nulls are ignored; the first row of a group gets null.  ``position`` is that of ``ordinal``.
    """
    groups = list(partition_by)
    start = Window.unboundedPreceding
    marks = {"_local": lambda w: F.max(value).over(w.rowsBetween(start, -1)), "_upto": lambda w: F.max(value).over(w.rowsBetween(start, 0))}
    t, last = _numbered(df, order, groups, position, marks)
    out = _with_earlier(t, last, groups, F.max("_last._upto"))
    return out.withColumn(name, F.greatest("_local", "_before")).select(*_columns(df), name)
