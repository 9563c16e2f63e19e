"""Exact duplicates found by comparing lists of content-defined chunks.

A text is cut where its own content says so, so equal passages give equal
chunks wherever they stand.  Each chunk is known by its SHA-256 identifier,
and a document by the ordered list of its chunks' identifiers (its recipe).
Long texts cross the network once at most, as distinct chunks, when the
identifiers are verified; documents are compared by their recipes alone.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidata.llm.tables import stored

#: A chunk ends at the first sentence end or line break after 1,024
#: characters, and after 8,192 characters where there is none.
CHUNK = r"(?s).{1024,8191}?[.!?\n]|.{1,8192}"


def normalised(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def chunk_store(docs: DataFrame, text: str = "text") -> DataFrame:
    """(chunk_id, chunk, uses): every distinct chunk of the corpus once."""
    pieces = docs.select(F.explode(chunks(normalised(F.col(text)))).alias("chunk"))
    return pieces.groupBy(chunk_id(F.col("chunk")).alias("chunk_id"), "chunk").agg(F.count("*").alias("uses"))


def verify_identifiers(store: DataFrame) -> None:
    """Fail if one identifier stands for two different chunk texts."""
    shared = store.groupBy("chunk_id").agg(F.count("*").alias("texts")).where("texts > 1")
    if not shared.isEmpty():
        raise ValueError("one chunk identifier stands for different texts")


def exact_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256, chunks.

    Texts are equal when they are the same after lower-casing A-Z; a null text
    equals the empty one.  The document with the largest id of each group is
    kept; a null id counts as smaller than any other.  Of rows that repeat an
    id as well as the text, all are marked kept.
    Other columns of `docs` are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    verify_identifiers(chunk_store(docs))
    whole = normalised(F.col("text"))
    recipes = stored(
        docs.select(
            "doc_id",
            F.sha2(whole, 256).alias("text_sha256"),
            F.transform(chunks(whole), chunk_id).alias("recipe"),
        ),
        "recipes",
    )
    repeated = stored(
        recipes.groupBy("recipe").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies")).where("copies > 1"),
        "repeated-recipes",
    )
    keep = F.coalesce("last_id", "doc_id")
    return recipes.join(repeated, "recipe", "left").select(
        F.col("doc_id").alias(id),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("chunks"),
    )


def drop_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, with all their columns.

    Of each group of equal texts one row with the largest id stays.  Ids may be
    null or stand for several texts: a row goes only if its text stays elsewhere.
    """
    columns, key = docs.columns, "_id_and_text"
    # As one value, null ids are equal, and one exchange serves both steps.
    dropped = exact_groups(docs, id, text).where(~F.col("kept")).select(F.struct(F.col(id).alias("id"), "text_sha256").alias(key))
    keyed = docs.withColumn(key, F.struct(F.col(id).alias("id"), F.sha2(normalised(F.col(text)), 256).alias("text_sha256")))
    return keyed.join(dropped, key, "left_anti").dropDuplicates([key]).select(*[F.col(f"`{c}`") for c in columns])
