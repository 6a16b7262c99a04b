"""Spelling suggestions equal a brute-force comparison of every unmatched name with every catalogue name."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rangekit.functions.names import consonants, deletion_keys
from rangekit.plans import search


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_deletion_keys_cover_close_pairs(spark):
    words = ["hesperina", "hesprina", "hespeirna", "hesperinaa", "xhesperin", "h", "", "ñandú", "nandu"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    keys = {r.w: set(r.k) for r in df.select("w", deletion_keys("w").alias("k")).collect()}
    for a in words:
        for b in words:
            if edit_distance(a, b) <= 2:
                assert keys[a] & keys[b], (a, b)


def test_consonants_of_close_texts_are_close(spark):
    words = ["hesperina", "hesprina", "hosperino", "io", "ab io", "", "e", "bcd", "ñandú", "nandu", "a\u00a0b"]
    short = {r.w: r.c for r in spark.createDataFrame([(w,) for w in words], "w string").select("w", consonants("w").alias("c")).collect()}
    assert short["hesperina"] == "hsprn" and short["ab io"] == "b"
    assert all(edit_distance(short[a], short[b]) <= edit_distance(a, b) for a in words for b in words)


@pytest.fixture()
def odd_names(spark, scratch_dir) -> str:
    """Made-up tables: names of vowels only, of one letter, missing, repeated, and alike but for vowels or spaces."""
    wanted = ["io aea", "Io aeae", "a", None, "", "Poa anua", "Poa anua", "poaannua", "Pua ennui", " poa  annua ", "Ñandú rex"]
    listed = ["io ae", "ao", "b", None, "Poa annua", "Poa annua", "Pia annua", "POA ANNUA", "Poa (=Pea) annua", "Nandu rex", "Ñandu rex"]
    master = spark.createDataFrame(list(enumerate(wanted)), "row_pos long, sci_name string")
    master.union(master.where("row_pos = 5")).write.parquet(os.path.join(scratch_dir, "species_master.parquet"))
    rows = [(i, 1 + i % 2, i, name) for i, name in enumerate(listed)]
    spark.createDataFrame(rows, "feature_id long, shard int, row_pos long, sci_name string").write.parquet(os.path.join(scratch_dir, "range_primary.parquet"))
    rows = [(i, i, name) for i, name in enumerate(listed[::2])]
    spark.createDataFrame(rows + rows[:2], "object_id long, row_pos long, Scientific_Name string").write.parquet(os.path.join(scratch_dir, "range_secondary.parquet"))
    return scratch_dir


def test_suggestions_for_odd_names_equal_brute_force(spark, odd_names):
    assert_suggestions_equal_brute_force(spark, odd_names)
    found = search.name_match_suggestions(spark, odd_names).where("suggestion = 'Pia annua'").collect()
    assert sorted((r.row_pos, r.distance) for r in found) == [(5, 2), (5, 2), (6, 2), (7, 2), (9, 2)]


def test_names_that_share_their_consonants_share_deletion_keys(spark, tiny):
    plan = search.name_match_suggestions(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "aeiou" in plan and plan.count("Aggregate [_text") == plan.count("Generate explode(") == 2


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_suggestions_equal_brute_force(spark, data_root, which):
    assert_suggestions_equal_brute_force(spark, os.path.join(data_root, which))


def assert_suggestions_equal_brute_force(spark, folder):
    missed = [(r.row_pos, r.sci_name) for r in search.unmatched_species(spark, folder).collect()]
    names = {}
    for r in (search.expanded_catalogue_names(spark, folder).where(F.col("name").isNotNull())
              .select("source", "name").distinct().collect()):
        names.setdefault(r.name, set()).add(r.source)
    want = {}
    for row_pos, sci in missed:
        a = sci.strip().lower()
        for name, sources in names.items():
            d = edit_distance(a, name.strip().lower())
            if 1 <= d <= 2:
                want[(row_pos, name)] = (d, sorted(sources))
    got = {(r.row_pos, r.suggestion): (r.distance, list(r.sources))
           for r in search.name_match_suggestions(spark, folder).collect()}
    assert got == want


def test_suggestion_ranks_are_dense(spark, tiny):
    rows = search.name_match_suggestions(spark, tiny).collect()
    by_row = {}
    for r in rows:
        by_row.setdefault(r.row_pos, []).append((r.distance, r.suggestion.encode(), r.rank))
    for entries in by_row.values():
        entries.sort()
        expected, last, rank = [], None, 0
        for d, s, _ in entries:
            if (d, s) != last:
                rank += 1
                last = (d, s)
            expected.append(rank)
        assert [e[2] for e in entries] == expected


def test_deletion_keys_are_not_broadcast(spark, tiny):
    plan = search.name_match_suggestions(spark, tiny)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [_key" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
