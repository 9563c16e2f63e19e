"""Corpus jobs over a folder of source tables, each `(spark, data_dir)` -> DataFrame."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidata.llm import alignment, centroids, credentials, exact_dedup, fingerprints, html_text, mixing, near_dedup, packing, quality, secrets, sharding, token_counts, toxicity
from incidata.llm.tables import stored

SHARDS = 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret-like string in every document, with the forest's verdict."""
    found = stored(secrets.findings(table(spark, data_dir, "documents")), "findings")
    model = secrets.train(credentials.with_plain_words(credentials.made_up_findings(spark), found))
    return secrets.judged(found, model).select(
        "doc_id", "start", F.length("secret_text").cast("long").alias("length"), "secret_text", "probability", "secret")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of each other, and which one of each group stays."""
    return exact_dedup.exact_groups(table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighed 5, 2, 1 in turn."""
    return mixing.mixed_sizes(table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, for 24 shards of near-equal bytes."""
    return sharding.shard_documents(table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 4,096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; labels of held-out documents are not learnt from."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.with_scores(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram-model tokens of every document, to budget a training run."""
    return token_counts.token_counts(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    return near_dedup.near_groups(table(spark, data_dir, "documents"), words=3, percent=85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and other furniture."""
    return html_text.extract_text(table(spark, data_dir, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document before and after its last third is replaced by the next document's beginning."""
    return fingerprints.compared_with_next(table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, and how tight each cluster is."""
    components = F.transform("centroid", lambda x: x.cast("string"))
    return centroids.clusters(table(spark, data_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join(components, ","), 256).alias("centroid_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; labels of held-out documents are not learnt from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    scored = quality.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary cover each other in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
