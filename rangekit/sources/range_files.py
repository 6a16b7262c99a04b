"""Exported range files read back as records: shapes, attributes and coordinate system.

A main file (``.shp``) is first cut into its records, which checks all lengths and decodes nothing. The records are then
dealt out anew, so that one large file becomes many tasks, and joined with the rows of the attribute table (``.dbf``) that
lies beside it, by position.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangekit.operators.repair import GEOMETRY_ARROW, as_rows, group_rings, is_sound, rebuild_even_odd, region_area
from rangekit.sources.shapefile import NULL_SHAPE, POLYGON, PRJ_WKT
from rangekit.sources.tables import GEOMETRY, table_path

FILE_SCHEMA = T.StructType([T.StructField("path", T.StringType(), False), T.StructField("length", T.LongType(), False),
                            T.StructField("modified_at", T.TimestampType()), T.StructField("content", T.BinaryType())])
FILE_CODE, HEADER_BYTES, POLYGON_HEAD = 9994, 100, 44


class BrokenFile(ValueError):
    """A main file whose structure doesn't hold."""


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The exported files with their bytes."""
    return spark.read.schema(FILE_SCHEMA).parquet(table_path(folder, "range_files"))


def cut_records(content: bytes | None) -> list[bytes]:
    """The content of each record of a main file; raises BrokenFile unless every length holds."""
    if content is None:
        raise BrokenFile("no content")
    if len(content) < HEADER_BYTES or struct.unpack_from(">i", content)[0] != FILE_CODE:
        raise BrokenFile("not a shapefile")
    if 2 * struct.unpack_from(">i", content, 24)[0] != len(content):
        raise BrokenFile("cut short or overlong")
    records, at = [], HEADER_BYTES
    while at < len(content):
        size = 2 * struct.unpack_from(">i", content, at + 4)[0] if at + 12 <= len(content) else -1
        record = content[at + 8 : at + 8 + max(size, 0)]
        if size < 4 or len(record) != size:
            raise BrokenFile(f"record {len(records) + 1} doesn't fit")
        kind = struct.unpack_from("<i", record)[0]
        if kind not in (NULL_SHAPE, POLYGON):
            raise BrokenFile(f"record {len(records) + 1} has shapes of type {kind}")
        if kind == POLYGON:
            parts, points = struct.unpack_from("<2i", record, 36) if size >= POLYGON_HEAD else (-1, -1)
            if min(parts, points) < 0 or size != POLYGON_HEAD + 4 * parts + 16 * points:
                raise BrokenFile(f"record {len(records) + 1} doesn't hold the points that it states")
            starts = np.frombuffer(record, "<i4", parts, POLYGON_HEAD)
            if parts and (starts[0] != 0 or (np.diff(starts) < 0).any() or starts[-1] > points):
                raise BrokenFile(f"record {len(records) + 1} has rings outside its points")
        records.append(record)
        at += 8 + size
    return records


def rings_of(record: bytes) -> list[np.ndarray] | None:
    """Rings of a polygon record as arrays of points, null for a null shape."""
    if struct.unpack_from("<i", record)[0] == NULL_SHAPE:
        return None
    parts, points = struct.unpack_from("<2i", record, 36)
    starts = np.frombuffer(record, "<i4", parts, POLYGON_HEAD)
    return np.split(np.frombuffer(record, "<f8", 2 * points, POLYGON_HEAD + 4 * parts).reshape(-1, 2), starts[1:]) if parts else []


def attribute_rows(content: bytes | None) -> list[dict[str, str]]:
    """Rows of an attribute table as text, without trailing spaces; what lies beyond the end of a damaged file is missing."""
    if content is None or len(content) < 32:
        return []
    many, head, width = struct.unpack_from("<IHH", content, 4)
    fields, at = [], 1
    for start in range(32, min(head, len(content)) - 31, 32):
        if content[start] == 0x0D:
            break
        fields.append((content[start : start + 11].split(b"\0")[0].decode("ascii", "replace"), at, at + content[start + 16]))
        at += content[start + 16]
    rows = (content[head + i * width : head + (i + 1) * width] for i in range(many if width else 0))
    return [{name: row[a:b].decode("utf-8", "replace").rstrip(" ") for name, a, b in fields} for row in rows if len(row) == width]


def _whole(text: str | None) -> int | None:
    try:
        return int(text) if text and text.strip() else None
    except ValueError:
        return int(float(text)) if text.strip().replace(".", "", 1).lstrip("+-").isdigit() else None


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for stem, content in zip(batch.column("stem"), batch.column("content")):
            try:
                records, reason = cut_records(content.as_py()), None
            except BrokenFile as why:
                records, reason = [None], str(why)
            yield pa.RecordBatch.from_arrays([pa.array([stem.as_py()] * len(records), pa.string()), pa.array(range(1, len(records) + 1), pa.int32()), pa.array(records, pa.binary()),
                                              pa.array([reason] * len(records), pa.string())], ["stem", "record", "shape", "reason"])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = []
        for record in batch.column("shape"):
            rings = rings_of(record.as_py())
            if rings is None:
                made.append((0, 0, 0.0, None, None))
                continue
            filled = [r for r in rings if len(r)]
            polygons = group_rings(filled)
            region = polygons if is_sound(polygons) else rebuild_even_odd(filled)
            made.append((len(rings), sum(map(len, rings)), region_area(region), as_rows(polygons), as_rows(region)))
        columns = [pa.array([m[i] for m in made], kind) for i, kind in enumerate([pa.int32(), pa.int32(), pa.float64(), GEOMETRY_ARROW, GEOMETRY_ARROW])]
        yield pa.RecordBatch.from_arrays([batch.column("stem"), batch.column("record"), *columns], ["stem", "record", "rings", "points", "area", "geometry", "region"])


def _attributes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for stem, content in zip(batch.column("stem").to_pylist(), batch.column("content")):
            rows = attribute_rows(content.as_py())
            yield pa.RecordBatch.from_arrays([
                pa.array([stem] * len(rows), pa.string()), pa.array(range(1, len(rows) + 1), pa.int32()), pa.array([r.get("COMNAME") or None for r in rows], pa.string()),
                pa.array([r.get("SCINAME") or None for r in rows], pa.string()), pa.array([_whole(r.get("speciesID")) for r in rows], pa.int64())], ["stem", "record", "common_name", "sci_name", "master_row"])


def _with_extension(files: DataFrame, folder: str, extension: str) -> DataFrame:
    """Stem and content of the files directly in the folder that end in this extension, in this case."""
    prefix = folder.rstrip("/") + "/"
    name = F.substring("path", len(prefix) + 1, 1 << 30)
    own = files.where(F.col("path").startswith(prefix)).withColumn("_name", name).where(~F.col("_name").contains("/") & F.col("_name").endswith(extension))
    return own.select(F.expr(f"substring(_name, 1, length(_name) - {len(extension)})").alias("stem"), "content")


def _cut_files(files: DataFrame, folder: str) -> DataFrame:
    return _with_extension(files, folder, ".shp").mapInArrow(_cut, "stem string, record int, shape binary, reason string")


def scan_range_files(files: DataFrame, folder: str) -> DataFrame:
    """One row for each record of every sound main file directly in `folder`.

    Columns: stem, record (from 1), common_name, sci_name and master_row from the attribute table, rings, points, area,
    geometry, region (sound polygons for the points inside an odd number of rings; the same as `geometry` unless rings
    cross) and crs, a code if the coordinate system is a known one, else its text.
    """
    shape = T.StructType([T.StructField("stem", T.StringType()), T.StructField("record", T.IntegerType()), T.StructField("rings", T.IntegerType()), T.StructField("points", T.IntegerType()),
                          T.StructField("area", T.DoubleType()), T.StructField("geometry", GEOMETRY), T.StructField("region", GEOMETRY)])
    records = _cut_files(files, folder).where("reason is null").drop("reason").repartition("stem", "record").mapInArrow(_decode, shape)
    attributes = _with_extension(files, folder, ".dbf").mapInArrow(_attributes, "stem string, record int, common_name string, sci_name string, master_row long")
    text = F.col("content").cast("string")
    known = F.coalesce(*[F.when(text == wkt, F.lit(code)) for code, wkt in PRJ_WKT.items()], text)
    systems = _with_extension(files, folder, ".prj").select("stem", known.alias("crs"))
    return records.join(attributes, ["stem", "record"], "left").join(systems, "stem", "left")


def broken_range_files(files: DataFrame, folder: str) -> DataFrame:
    """Stem and reason of the main files that can't be read."""
    return _cut_files(files, folder).where("reason is not null").select("stem", "reason")
