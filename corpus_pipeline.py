"""From raw documents to packed training sequences, in five stages that each write their result.

Toxic documents go, one document of each group of near duplicates stays, documents that hold benchmark items go,
personal data in the rest is replaced by its kind, and what remains is packed into sequences of 1024 tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.llm.decontamination import find_leaks
from rangekit.llm.near_duplicates import without_near_duplicates
from rangekit.llm.packing import TOKENIZER_FILE, pack
from rangekit.llm.pii import find_personal_data, redacted
from rangekit.llm.toxicity import learnable, score_texts, train
from rangekit.session import checkpoint_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """Identifier and text, with all other columns in one, so that none can be taken for a column that a stage makes."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents again, in their order."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is under one half."""
    rows = set_aside(docs)
    model = train(rows, learnable(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return restored(score_texts(rows, model, keep_text=True).where("score < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return restored(without_near_duplicates(set_aside(docs)), docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    found = find_leaks(set_aside(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return restored(found.where("size(leaks) = 0"), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets; `n_chars`, if there, follows the new text."""
    found = find_personal_data(set_aside(docs).withColumn("original", F.coalesce("text", F.lit(""))))
    rows = restored(found.withColumn("text", redacted(F.col("original"), F.col("spans"))), docs.columns)
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder wherever Spark keeps it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`.

    Each stage's result is a Parquet table in a new folder below the checkpoint folder; it is deleted once the next
    stage has written its own, and the last one stays.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove(spark, f"{folder}/{number - 1}")
    return docs
