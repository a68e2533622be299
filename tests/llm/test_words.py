"""Hashes of words: equal for equal words wherever they stand, different for words made to collide."""

from __future__ import annotations

import random

import pyarrow as pa

from panelforge.llm.packing import tokenizer_path
from panelforge.llm.token_counts import TokenCounter
from panelforge.llm.words import NOT_SPACE, hashed_words


def _alternating(n: int) -> tuple[str, str]:
    """The Thue-Morse word of ``2**n`` letters and its complement, equal for any polynomial modulo a power of two."""
    one, other = "a", "b"
    for _ in range(n):
        one, other = one + other, other + one
    return one, other


def test_words_made_to_collide():
    one, other = _alternating(11)
    hashes, _ = hashed_words(pa.array([f"{one} {other} {one}", other]), NOT_SPACE)
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]


def test_equal_words_have_equal_hashes():
    pick = random.Random(8)
    words = ["".join(pick.choice("abcé😀") for _ in range(pick.choice([1, 2, 9, 3000]))) for _ in range(400)]
    order = [pick.choice(words) for _ in range(4000)]
    hashes, _ = hashed_words(pa.array([" ".join(order[:2500]), " ".join(order[2500:])]), NOT_SPACE)
    seen = dict(zip(order, hashes.tolist()))
    assert [seen[w] for w in order] == hashes.tolist()
    assert len(set(seen.values())) == len(seen)


def test_token_counts_of_colliding_words():
    from tokenizers import Tokenizer

    with open(tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, counter = Tokenizer.from_str(definition), TokenCounter(definition)
    texts = [*_alternating(11), "The end"]
    assert counter(pa.array(texts)).tolist() == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
