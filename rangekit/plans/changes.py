"""What changed in the primary catalogue since an earlier date, per feature and per species."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.functions.geometry import has_shape
from rangekit.functions.names import expand_synonyms
from rangekit.operators.overlay import union_areas
from rangekit.sources.tables import read_history, read_primary

SINCE = datetime(2025, 1, 1, tzinfo=timezone.utc)
COMPARED = ["common_name", "geometry", "sci_name", "shard"]
#: Areas below this, in square degrees, are rounding noise.
NO_AREA = 1e-9


def _species(state: str) -> Column:
    names = F.transform(expand_synonyms(F.col(state)["sci_name"]), lambda v: v["name"])
    return F.filter(F.array_distinct(names), lambda name: name.isNotNull())


def edited_features(spark: SparkSession, folder: str, since: datetime = SINCE) -> DataFrame:
    """Features whose row came, went or was edited after ``since``: feature_id and its states ``was`` and ``now``.

    A state holds the ``COMPARED`` columns, and is null where the feature did not exist.  Rows without an edit time
    count as old.  Only edited features are shuffled with their shapes.
    """
    primary = read_primary(spark, folder)
    recent = F.coalesce(F.col("edited_at") > F.lit(since), F.lit(False))
    now = primary.where(recent).select("feature_id", F.struct(*COMPARED).alias("now"))
    valid = read_history(spark, folder).where((F.col("edited_at") <= F.lit(since)) & (F.col("replaced_at") > F.lit(since)))
    was = (valid.join(primary.where(~recent).select("feature_id"), "feature_id", "left_anti")
           .groupBy("feature_id").agg(F.max_by(F.struct(*COMPARED), F.struct("edited_at", "version_id")).alias("was")))
    return was.join(now, "feature_id", "full").select("feature_id", "was", "now")


def catalogue_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Features added, removed or changed since ``SINCE``, what changed, and the species to merge again."""
    differs = [F.when(~F.col("was")[c].eqNullSafe(F.col("now")[c]), F.lit(c)) for c in COMPARED]
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    fields = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    empty = F.array().cast("array<string>")
    species = F.array_union(*[F.when(F.col(s).isNotNull(), _species(s)).otherwise(empty) for s in ["was", "now"]])
    log = edited_features(spark, folder).select("feature_id", change.alias("change"), fields.alias("fields"), F.sort_array(species).alias("species"))
    return log.where((F.col("change") != "changed") | (F.size("fields") > 0))


def range_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each primary species' merged range at ``SINCE`` and now, with the area it gained and lost."""
    recent = F.coalesce(F.col("edited_at") > F.lit(SINCE), F.lit(False))
    steady = read_primary(spark, folder).where(~recent).select(F.struct(*COMPARED).alias("state"), F.explode(F.array(F.lit(0), F.lit(1))).alias("layer"))
    edited = edited_features(spark, folder).select(F.inline(F.array(
        *[F.struct(F.col(s).alias("state"), F.lit(i).alias("layer")) for i, s in enumerate(["was", "now"])]))).where(F.col("state").isNotNull())
    records = steady.union(edited).select(F.explode(_species("state")).alias("sci_name"), "layer", F.col("state.geometry").alias("geometry"))
    counts = records.groupBy("sci_name").agg(F.count_if(F.col("layer") == 0).alias("features_before"), F.count_if(F.col("layer") == 1).alias("features_now"))
    areas = union_areas(records.where(has_shape("geometry")), ["sci_name"], layer="layer")
    area = lambda value: F.when(value >= NO_AREA, value).otherwise(F.lit(0.0))
    return counts.join(areas, "sci_name", "left").select(
        "sci_name", "features_before", "features_now", area(F.col("area0")).alias("area_before"), area(F.col("area1")).alias("area_now"),
        area(F.col("area1") - F.col("area_both")).alias("gained"), area(F.col("area0") - F.col("area_both")).alias("lost"))
