"""Token blocks: ids are counted as they are made, by tasks that use one core each."""

import os
from collections import Counter
from pathlib import Path

import pytest

from pnlcast.llm import token_blocks
from pnlcast.llm.bpe import tokenizer_file
from pnlcast.llm.scratch import Scratch

THREADS = Path("/proc/self/task")


@pytest.mark.skipif(not THREADS.exists(), reason="counts the process's threads in /proc")
def test_the_library_starts_no_threads():
    before = len(os.listdir(THREADS))
    encoder = token_blocks._library_encoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    encoder.encode([f"text{n} of{n}" for n in range(2000)])
    assert len(os.listdir(THREADS)) == before


def test_frequencies_count_every_id(spark):
    docs = spark.createDataFrame([(n, f"row {n % 7} of a table" if n % 5 else None) for n in range(200)], "doc_id long, text string").repartition(4)
    blocks, frequencies = token_blocks.write_token_blocks(docs, tokenizer_file(), Scratch(spark, "counted"))
    ids = [x for row in token_blocks.read_token_blocks(blocks, frequencies).collect() for x in row["ids"]]
    assert {row["symbol"]: row["n"] for row in frequencies.collect()} == Counter(ids)
