"""Python workers serve many tasks, so a step must not keep the memory of one that has ended."""

from pathlib import Path

import numpy as np
import pytest

from pnlcast.llm.flat_text import frees_memory

STATUS = Path("/proc/self/statm")


@pytest.mark.skipif(not STATUS.exists(), reason="reads the process's memory from /proc")
def test_a_step_returns_its_memory():
    kept = []

    def step(batches):
        parts = [np.ones(12_000) for _ in range(2000)]
        kept.append(np.ones(12_000))  # lies behind the others, as a worker's caches may
        yield from batches
        del parts

    def grown_mb(run) -> float:
        before = int(STATUS.read_text().split()[1])
        assert list(run(iter([1, 2]))) == [1, 2]
        return (int(STATUS.read_text().split()[1]) - before) * 4096 / 1e6

    assert grown_mb(frees_memory(step)) < 40
