"""The whole pipeline over documents whose extra columns have the names of columns that stages make."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["original", "score", "base", "spans", "leaks", "offending", "row_key", "component_id"]


def test_each_stage_takes_effect_and_keeps_other_columns(spark, scratch_dir):
    """All texts are made up: clean ones, rude ones, copies, one benchmark item and one address."""
    draw, words = random.Random(1), [f"word{i}" for i in range(300)]

    def prose(n: int = 60) -> str:
        return " ".join(draw.choices(words, k=n)) + "."

    texts = {i: prose() for i in range(60)} | {i: f"{prose(20)} You vile rotten scum. {prose(20)}" for i in range(100, 160)}
    item = prose(20)
    texts |= {200: texts[3], 201: texts[4] + " more", 202: f"{prose()} {item} {prose()}", 203: f"{prose()} Write to ann@example.org. {prose()}", 204: None, 205: ""}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n_chars", F.length("text"))
    rows = rows.withColumns({c: F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")) for c in CLASHING})
    rows.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(100 <= i < 160)) for i in texts if i < 200 and i % 2], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.columns == columns
        left[name] = {r.doc_id: r for r in docs.collect()}
    clean = {i for i in texts if not 100 <= i < 160}
    assert set(left["toxicity"]) == clean
    groups = Counter(min(i, {200: 3, 201: 4}.get(i, i)) for i in left["near duplicates"])
    assert set(groups) == clean - {200, 201} and max(groups.values()) == 1
    assert set(left["near duplicates"]) - set(left["benchmark decontamination"]) == {202}
    final = left["personal data"]
    assert "[EMAIL]" in final[203].text and "ann@" not in final[203].text and final[203].n_chars == len(final[203].text)
    assert all(r[c] == f"{c} of {i}" for i, r in final.items() for c in CLASHING)
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.collect()} == set(final)
    (written,) = {os.path.dirname(os.path.dirname(f)).removeprefix("file://") for f in packed.inputFiles()}
    assert os.listdir(written) == [str(len(corpus_pipeline.STAGES) - 1)]
