"""Memory that a task needs for hashing a group of texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from listingpulse.llm.toxicity import fired_votes
from listingpulse.llm.words import GROUP_BYTES, text_groups


def test_a_group_of_texts_is_hashed_in_little_memory():
    column = pa.array(["made up words for this test " * 40] * 6000)  # about 6 MB
    voters = np.array([1, 2, 3], np.uint32)
    tracemalloc.start()
    for first, last in text_groups(column, GROUP_BYTES):
        fired_votes(column.slice(first, last - first), voters)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20, f"{peak >> 20} MB"
