"""The secret scan on credential formats it never saw, all made up for the test."""

import time

import pytest
from pyspark.sql import functions as F

from incidata.llm import credentials, secrets

UNSEEN = ("code host token", "payment key", "mail key", "random password")


def test_unseen_formats_are_found(spark):
    seen = tuple(name for name in credentials.FORMATS if name not in UNSEEN)
    model = secrets.train(credentials.made_up_findings(spark, 12_000, 11, seen))
    judged = secrets.judged(credentials.made_up_findings(spark, 3_000, 99, UNSEEN), model)
    right, found, real = judged.agg(F.sum((F.col("secret") & (F.col("label") == 1)).cast("int")), F.sum(F.col("secret").cast("int")), F.sum("label")).first()
    assert right / real > 0.9 and right / found > 0.9


def test_look_alikes_alone_teach_nothing(spark):
    harmless = credentials.made_up_findings(spark, 50).where("label = 0")
    with pytest.raises(ValueError):
        secrets.train(harmless)


def test_plain_words_of_the_corpus_are_harmless(spark):
    found = secrets.findings(spark.createDataFrame([(1, 'extraordinarily long words and password = "unbelievable" here'), (2, None)], "doc_id long, text string"))
    added = credentials.with_plain_words(credentials.made_up_findings(spark, 10).limit(0), found).collect()
    assert [tuple(r) for r in added] == [("extraordinarily", "", 0)]


@pytest.mark.parametrize("line", ['x = "' + '\\"' * 20_000, "'" * 40_001, "a=" * 20_000, '"a\\' * 15_000])
def test_unended_quotes_take_linear_time(line):
    start = time.perf_counter()
    secrets.candidates(line)
    assert time.perf_counter() - start < 1
