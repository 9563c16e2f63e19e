"""Packing reads long texts a part at a time."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from incidata.llm import packing


def test_a_task_splits_few_texts_into_words_at_a_time():
    text = "alpha beta gamma delta " * 25_000
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(8)), "text": [text] * 8})
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tracemalloc.start()
    try:
        found = pa.Table.from_batches(packing.task_pieces(iter([batch]), definition, 4_096, np.array([2], "<u4").tobytes(), "doc_id"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(found["doc_id"].to_pylist()) == set(range(8)) and len(set(found["doc_tokens"].to_pylist())) == 1
    assert peak < 25_000_000
