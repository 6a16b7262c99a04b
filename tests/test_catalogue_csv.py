"""Catalogue attributes from CSV files, damaged lines included."""

from __future__ import annotations

import datetime as dt
import os

from rangekit.sources.catalogue_csv import attributes_of, read_attributes, write_attribute_tables
from rangekit.sources.tables import PRIMARY_SCHEMA, SECONDARY_SCHEMA


def test_odd_text_survives_and_damaged_lines_are_set_aside(spark, scratch_dir):
    """The lines are made up; one lacks a field and one has a field too many."""
    header = ",".join(f.name for f in attributes_of(PRIMARY_SCHEMA))
    lines = ['1,1,1," Aus, ""bus""\r\n x ",NA,,"",a\tb ,c,2020-01-02 03:04:05,EPSG:4326', "2,1,2,Cus dus,x,x,x,x,x,2020-01-02 03:04:05", "3,1,x,NA ,na,x,x,x,x,soon,x", "4,1,4,a,b,c,d,e,f,NA,h,i"]
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/shard.csv", "w", encoding="utf-8-sig", newline="") as file:
        file.write("\n".join([header, *lines]) + "\n")
    with open(f"{scratch_dir}/secondary.csv", "w", encoding="utf-8") as file:
        file.write(",".join(f.name for f in attributes_of(SECONDARY_SCHEMA)) + "\n")
    rows = {r.feature_id: r for r in read_attributes(spark, f"{scratch_dir}/in", PRIMARY_SCHEMA).collect()}
    assert tuple(rows[1])[:-1] == (1, 1, 1, ' Aus, "bus"\r\n x ', None, "", "", "a\tb ", "c", dt.datetime(2020, 1, 2, 3, 4, 5), "EPSG:4326", None)
    assert (rows[3].row_pos, rows[3].sci_name, rows[3].common_name, rows[3].edited_at, rows[3].damaged) == (None, "NA ", "na", None, None)
    assert all(rows[i].damaged.strip() == lines[i - 1] and rows[i].sci_name is None for i in (2, 4))
    write_attribute_tables(spark, f"{scratch_dir}/in", f"{scratch_dir}/secondary.csv", f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out/primary").count() == 2
    assert {(r.source, os.path.basename(r.file)) for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()} == {("primary", "shard.csv")}
