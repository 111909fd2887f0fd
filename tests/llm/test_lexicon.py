from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from finloom.llm import lexicon
from finloom.llm.lexicon import Lexicon

# Words that differ only in length or trailing bytes, both shorter and longer than the key size.
FILLS = [b"a", b"\0", b"\xff"]
ENDS = [b"", b"\x0f", b"b"]
WORDS = sorted(
    {fill * size + suffix for fill, size, suffix in product(FILLS, range(20), ENDS)}
)


def to_binary_array(words):
    return pa.array(words, pa.large_binary())


@pytest.mark.parametrize(
    "multipliers",
    [lexicon.MULTIPLIERS, np.zeros(2, np.uint64)],
    ids=["spread", "one slot"],
)
@pytest.mark.parametrize(
    "added", [[], WORDS[::2], WORDS[1::2], WORDS], ids=["none", "even", "odd", "all"]
)
def test_lookup_finds_exactly_the_added_words(monkeypatch, multipliers, added):
    monkeypatch.setattr(lexicon, "MULTIPLIERS", multipliers)
    monkeypatch.setattr(lexicon, "BLOCK_WORDS", 50)
    vocabulary = Lexicon(len(added))
    for batch in (added[:30], [], added[30:]):
        vocabulary.add(to_binary_array(batch))
    assert len(vocabulary) == len(added)
    assert vocabulary.find(to_binary_array(WORDS * 2)).tolist() == [
        added.index(word) if word in added else -1 for word in WORDS * 2
    ]
    assert vocabulary.find(to_binary_array([])).tolist() == []
