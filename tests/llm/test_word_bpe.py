"""Token ids equal those of the library for every letter and for very long words."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tillsight.llm.queries import default_tokenizer
from tillsight.llm.word_bpe import WordBpe


@pytest.fixture(scope="module")
def both():
    return WordBpe(default_tokenizer()), Tokenizer.from_file(default_tokenizer())


def _differing(both, texts: list[str]) -> list[str]:
    ours, library = both
    expected = library.encode_batch(texts, add_special_tokens=False)
    return [t for t, ids, e in zip(texts, ours.encode(texts), expected) if ids.tolist() != e.ids]


def test_every_character_inside_a_word(both):
    texts = [f"a{chr(c)}b {chr(c)}" for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    assert _differing(both, texts) == []


def test_mixed_texts(both):
    pick = random.Random(8)
    letters = "aAbzZ'sS ȺȾƏƐƆƉİÉéßẞKÅ19 \n\t.,-_中и́<|endoftext|>"
    assert _differing(both, ["".join(pick.choice(letters) for _ in range(pick.randrange(60))) for _ in range(4000)]) == []


def test_long_words_with_swapped_halves(both):
    one, other = "ab" * 2048, "cde" * 1365 + "f"
    assert _differing(both, [f"{one}{other} {other}{one}", f"{other}{one}"]) == []
