"""Shapefile encoding for one range per file, done inside Spark tasks.

A range file is the usual set: ``.shp`` (polygons), ``.shx`` (record index), ``.dbf``
(attributes, dBase III), ``.prj`` (coordinate system as WKT) and ``.cpg`` (text encoding).
Rings are written with shells clockwise and holes counter-clockwise, as the format requires.
The format limits field names to 10 bytes and text values to 254 bytes; longer text is cut at a
character boundary.
"""

from __future__ import annotations

import datetime as dt
import struct

POLYGON = 5
NULL_SHAPE = 0
TEXT_LIMIT = 254

# Well-known text of the geographic coordinate systems the catalogues declare.
PRJ_WKT = {
    "EPSG:4326": ('GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
                  'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'),
    "EPSG:4269": ('GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",'
                  'SPHEROID["GRS_1980",6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],'
                  'UNIT["Degree",0.0174532925199433]]'),
}


def _signed_area(ring) -> float:
    return 0.5 * sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:]))


def _closed(ring):
    pts = [(float(p["x"]), float(p["y"])) for p in ring]
    if pts and pts[0] != pts[-1]:
        pts.append(pts[0])
    return pts


def _rings(geometry):
    """Rings in file order: each polygon's shell clockwise, then its holes counter-clockwise."""
    out = []
    for polygon in geometry or []:
        for i, ring in enumerate(polygon):
            pts = _closed(ring)
            if len(pts) < 4:
                continue
            clockwise = _signed_area(pts) < 0
            if clockwise != (i == 0):
                pts.reverse()
            out.append(pts)
    return out


def _header(file_words: int, box) -> bytes:
    return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, file_words)
            + struct.pack("<2i4d4d", 1000, POLYGON, *box, 0.0, 0.0, 0.0, 0.0))


def encode_shp(geometry) -> tuple[bytes, bytes]:
    """(.shp, .shx) bytes for a file holding one multipolygon record (a null shape when empty)."""
    rings = _rings(geometry)
    if rings:
        xs = [x for r in rings for x, _ in r]
        ys = [y for r in rings for _, y in r]
        box = (min(xs), min(ys), max(xs), max(ys))
        parts, start = [], 0
        for r in rings:
            parts.append(start)
            start += len(r)
        content = struct.pack("<i4d2i", POLYGON, *box, len(rings), start)
        content += struct.pack(f"<{len(parts)}i", *parts)
        content += b"".join(struct.pack("<2d", x, y) for r in rings for x, y in r)
    else:
        box = (0.0, 0.0, 0.0, 0.0)
        content = struct.pack("<i", NULL_SHAPE)
    record = struct.pack(">2i", 1, len(content) // 2) + content
    shp = _header((100 + len(record)) // 2, box) + record
    shx = _header((100 + 8) // 2, box) + struct.pack(">2i", 50, len(content) // 2)
    return shp, shx


def _text(value, width: int = TEXT_LIMIT) -> bytes:
    raw = ("" if value is None else str(value)).encode("utf-8")
    if len(raw) > width:
        raw = raw[:width].decode("utf-8", "ignore").encode("utf-8")
    return raw.ljust(width, b" ")


def encode_dbf(fields: list[tuple[str, str, int]], values: list) -> bytes:
    """One-record dBase III table.  ``fields``: (name of at most 10 bytes, 'C' or 'N', width)."""
    today = dt.date.today()
    record_len = 1 + sum(w for _, _, w in fields)
    head = struct.pack("<4BIHH20x", 3, today.year - 1900, today.month, today.day, 1,
                       32 + 32 * len(fields) + 1, record_len)
    desc = b""
    for name, kind, width in fields:
        encoded = name.encode("ascii")
        if len(encoded) > 10:
            raise ValueError(f"field name longer than 10 bytes: {name}")
        desc += struct.pack("<11sc4xBB14x", encoded, kind.encode("ascii"), width, 0)
    body = b" "
    for (name, kind, width), value in zip(fields, values):
        if kind == "N":
            body += (b"" if value is None else str(int(value)).encode("ascii")).rjust(width, b" ")[:width]
        else:
            body += _text(value, width)
    return head + desc + b"\r" + body + b"\x1a"


def encode_range_files(geometry, crs: str | None, fields, values) -> dict[str, bytes]:
    """All files of one range, keyed by extension."""
    shp, shx = encode_shp(geometry)
    files = {".shx": shx, ".dbf": encode_dbf(fields, values), ".cpg": b"UTF-8", ".shp": shp}
    if crs in PRJ_WKT:
        files[".prj"] = PRJ_WKT[crs].encode("ascii")
    return files


def decode_shp(data: bytes) -> list[list[list[tuple[float, float]]]]:
    """Polygon records of a .shp file, each as its list of rings (point tuples)."""
    out, pos = [], 100
    while pos < len(data):
        _, words = struct.unpack(">2i", data[pos:pos + 8])
        content = data[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        (kind,) = struct.unpack("<i", content[:4])
        if kind == NULL_SHAPE:
            out.append([])
            continue
        n_parts, n_points = struct.unpack("<2i", content[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts])) + [n_points]
        base = 44 + 4 * n_parts
        pts = [struct.unpack("<2d", content[base + 16 * i: base + 16 * i + 16]) for i in range(n_points)]
        out.append([pts[parts[i]:parts[i + 1]] for i in range(n_parts)])
    return out
