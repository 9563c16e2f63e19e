"""The corpus pipeline and its near-copy stage on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from incidata.llm import near_dedup

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran sel tim von dur".split()]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def near(text: str) -> str:
    return text + " added"


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(1, a), (5, near(a)), (5, b), (None, c), (None, near(c)), (None, prose(4)), (8, None), (8, None), (9, "")]
    kept = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [r.text for r in kept]
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1 if a in texts else 5, 5, 8, 9]
    assert b in texts and prose(4) in texts and len({a, near(a)} & set(texts)) == len({c, near(c)} & set(texts)) == 1


def test_whole_pipeline(spark, tmp_path):
    toxic = "vilefoul"
    docs = [(i, prose(i), "en", f"s{i % 2}", 0) for i in range(400)]
    docs = [(i, f"{t} {toxic} {toxic}" if i % 5 == 0 else t, *rest) for i, t, *rest in docs]
    docs += [(1000, prose(1).upper(), "en", "s1", 0), (1001, near(prose(2)), "en", "s0", 0), (1002, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, str(tmp_path)).cache()
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in rows.select("doc_id").collect()}
    clean = {i for i in range(400) if i % 5}
    assert kept["toxicity"] == clean | {1000, 1001, 1002}
    assert kept["exact dedup"] == kept["toxicity"] - {1} and kept["near dedup"] == kept["exact dedup"] - {1001}
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} <= kept["near dedup"]
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 4096
