"""Reports read back as they were written, and the search reports agree with the jobs behind them."""

from __future__ import annotations

import os

from rangekit.plans import reports, search


def test_report_round_trip(spark, scratch_dir):
    # Made-up texts that a careless CSV writer would change.
    texts = [None, "", " outer ", 'a "quoted" word', "a,b", "two\nlines", "back\\slash"]
    rows = spark.createDataFrame([(10 * i, t) for i, t in enumerate(texts)], "place int, name string")
    path = os.path.join(scratch_dir, "report")
    reports.write_report(rows, path, ["place"], ["name"])
    found = reports.read_report(spark, path, "name string").orderBy("row").collect()
    assert [(r.row, r.name) for r in found] == list(enumerate(texts, 1))


def test_search_reports(spark, tiny, scratch_dir):
    reports.write_search_reports(spark, tiny, scratch_dir)
    read = lambda name, schema: reports.read_report(spark, os.path.join(scratch_dir, name), schema).orderBy("row").collect()
    matches = search.full_name_match_report(spark, tiny).orderBy("pos").collect()
    assert [tuple(r) for r in read("full_name_matches", "primary string, secondary string")] == [tuple(r) for r in matches]
    unmatched = search.unmatched_species(spark, tiny).orderBy("row_pos").collect()
    assert [r.sci_name for r in read("not_matched", "sci_name string")] == [r.sci_name for r in unmatched]
    assert len(read("wanted_species", "common_name string, sci_name string, short_name string, species_id bigint")) == search.master_table(spark, tiny).count()
