"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept; `run` writes every
result to the shared checkpoint folder before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from incidata.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from incidata.llm.tables import stored


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on `labels` calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its share of the words; documents may recur up to three times."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all tokens out in sequences of 4,096."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mixture", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
