"""Texts are taken in blocks, so that the arrays made from them stay small."""

import tracemalloc

import pyarrow as pa

from feedhouse.llm.neardup import shingle_sets
from feedhouse.llm.wordarrays import blocks


def test_arrays_made_from_a_batch_of_texts_stay_small():
    texts = pa.record_batch([pa.array([f"{i} some words of text " * 50 for i in range(4000)])], ["text"])
    assert texts.nbytes > 4 << 20
    tracemalloc.start()
    rows = 0
    for part in blocks(texts, "text"):
        rows += len(shingle_sets(part.column("text"), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == texts.num_rows
    assert peak < 40 << 20
