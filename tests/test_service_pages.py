"""Service pages against a plain reading with Python's JSON parser."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rangekit.sources.service_pages import PAGE_SCHEMA, load_service_pages, read_pages, write_service_layer

EPOCH = dt.date(1970, 1, 1)


def plain_layer(pages) -> list[tuple]:
    copies = {}
    for page in sorted(pages, key=lambda p: (p.fetched_at, p.page_id)):
        try:
            answer = json.loads(page.body or "")
        except ValueError:
            continue
        if isinstance(answer, dict) and isinstance(answer.get("features"), list):
            for feature in answer["features"]:
                if feature["attributes"].get("OBJECTID") is not None:
                    copies.setdefault(feature["attributes"]["OBJECTID"], []).append(feature)
    rows = []
    for key, delivered in copies.items():
        a, rings = delivered[-1]["attributes"], (delivered[-1].get("geometry") or {}).get("rings")
        listed = a.get("ESA_Listing_Date")
        rows.append((key, a.get("Scientific_Name"), a.get("Common_Name"), a.get("ESA_Listing_Status"), None if listed is None else EPOCH + dt.timedelta(days=listed // 86_400_000),
                     a.get("Acres"), None if rings is None else len(rings), None if rings is None else sum(map(len, rings)), len(delivered)))
    return sorted(rows)


@pytest.mark.parametrize("table", ["sf0.1", "odd"])
def test_layer_equals_a_plain_reading(spark, data_root, table):
    folder = os.path.join(data_root, table)
    pages = spark.read.parquet(f"{folder}/secondary_pages.parquet").collect()
    assert sorted(map(tuple, load_service_pages(spark, folder).collect())) == plain_layer(pages)


def test_failed_pages_are_set_aside_and_order_does_not_matter(spark, scratch_dir):
    """The answers are made up; the last copy of object 1 is the one fetched last, not the last row."""
    def page(*features) -> str:
        return json.dumps({"features": [{"attributes": {"OBJECTID": i, "Scientific_Name": name, "ESA_Listing_Date": -1}, **shape} for i, name, shape in features]})

    def at(second: int) -> dt.datetime:
        return dt.datetime(2020, 1, 1, 0, 0, second)

    square = [[[0, 0], [0, 4], [4, 4], [4, 0], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2]]]
    good = page((1, "new", {"geometry": {"rings": square}}), (2, None, {"geometry": {"rings": []}}), (None, "x", {}))
    rows = [(3, 0, at(9), 500, good), (1, 0, at(1), 200, page((1, "old", {}), (3, "y", {"geometry": None}))), (4, 20, at(3), 200, good[:-9]), (5, 20, at(4), 200, None),
            (6, 40, at(5), 200, good + " x"), (7, 60, at(5), 200, '{"error": {"message": "busy"}}'), (8, 80, at(5), 200, "[1]"), (9, 100, at(5), 200, '{"features": 1}'), (10, 60, at(6), 200, page())]
    spark.createDataFrame(rows, PAGE_SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/secondary_pages.parquet")
    write_service_layer(spark, scratch_dir, f"{scratch_dir}/out")
    layer = {r.object_id: r for r in spark.read.parquet(f"{scratch_dir}/out/layer").collect()}
    assert {i: (r.Scientific_Name, r.ESA_Listing_Date) for i, r in layer.items()} == {1: ("new", dt.date(1969, 12, 31)), 2: (None, dt.date(1969, 12, 31)), 3: ("y", dt.date(1969, 12, 31))}
    assert [[len(ring) for ring in polygon] for polygon in layer[1].geometry] == [[5, 5]] and layer[2].geometry == [] and layer[3].geometry is None
    assert len(layer[1]) == 41
    reasons = {r.page_id: r.reason for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()}
    assert reasons == {4: "incomplete JSON", 5: "no answer", 6: "incomplete JSON", 7: "error: busy", 8: "no list of features", 9: "no list of features"}
    missing = {r.result_offset: (r.attempts, r.reason) for r in spark.read.parquet(f"{scratch_dir}/out/missing_offsets").collect()}
    assert missing == {20: (2, "no answer"), 40: (1, "incomplete JSON"), 80: (1, "no list of features"), 100: (1, "no list of features")}
    assert read_pages(spark, scratch_dir).where(F.col("reason").isNull()).count() == 3
