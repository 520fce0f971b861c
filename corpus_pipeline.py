"""Clean and pack a corpus in five stages: quality, repeated lines, near copies, personal data, packing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseport.llm import line_dedup, near_duplicates, packing, personal_data, quality_rules
from caseport.llm.batches import only_ids, read_table
from caseport.session import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return quality_rules.keep_good(docs, quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels")))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that a document with a smaller id holds."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    # An id alone could name two texts, of which one is a copy.
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("dropped_id"), "text_hash").distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(dropped["dropped_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and the terms that give it away replaced."""
    return personal_data.sanitize(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in token sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("lines", new_lines),
    ("near_copies", single_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
