"""Geometry measures as built-in column expressions over the nested multipolygon type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def points(geometry) -> Column:
    """All points of a geometry, holes included, as one array (empty for null)."""
    return F.flatten(F.flatten(F.coalesce(_col(geometry), F.array().cast("array<array<array<struct<x:double,y:double>>>>"))))


def point_count(geometry) -> Column:
    """Number of points (0 for null or [])."""
    return F.size(points(geometry))


def is_empty(geometry) -> Column:
    """True for [] (false for null and for any geometry with a polygon)."""
    return F.size(_col(geometry)) == 0


def has_shape(geometry) -> Column:
    """True when the geometry is neither null nor []."""
    return _col(geometry).isNotNull() & (F.size(_col(geometry)) > 0)


def bbox(geometry) -> dict[str, Column]:
    """Per-row extremes of x and y (null when the geometry has no point)."""
    pts = points(geometry)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return {"xmin": F.array_min(xs), "ymin": F.array_min(ys), "xmax": F.array_max(xs), "ymax": F.array_max(ys)}


def shape_hash(geometry) -> Column:
    """Hash of a geometry's points and of how they are grouped into rings and polygons."""
    sizes = F.transform(_col(geometry), lambda polygon: F.transform(polygon, F.size))
    return F.xxhash64(_col(geometry), F.to_json(sizes))
