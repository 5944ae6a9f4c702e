"""Hashes of words in flat byte arrays."""

import numpy as np

from quarry.llm.flat_text import RangeHash, lower_ascii


def test_long_regular_words_have_hashes_of_their_own():
    ones = np.array([i.bit_count() % 2 for i in range(1024)], np.uint8)
    raw = np.concatenate([97 + ones, [32], 98 - ones, [32], 65 + ones]).astype(np.uint8)
    start = np.array([0, 1025, 2050])
    first, second, capitals = RangeHash(raw, lower_ascii()).of_words(start, start + 1024)
    assert first != second and first == capitals
    assert len(set(RangeHash(raw).of_words(start, start + 1024))) == 3
