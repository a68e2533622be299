"""Packing against the tokenizer library and plain arithmetic, on small made-up texts."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from panelforge.llm import packing


def _texts() -> list[str | None]:
    """Made-up texts, odd and very long ones among them."""
    pick = random.Random(11)
    words = ["river", "stone", " ", "\n\n", "Été", "42", "don't", "🙂", "<|endoftext|>", "x" * 300]
    long = [" ".join(pick.choices(words, k=n)) for n in (1, 5, 50, 400, 900, 3000, 20_000)]
    return [None, "", " ", *long, long[3], "a" * 50_000]


def test_packed_documents(spark):
    rows = [(k, text, k) for k, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    ids = {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID] for k, text, _ in rows}

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4"))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for k, found in pieces.items():
        at = 0
        for number, (piece, start, length) in enumerate(sorted(found)):
            assert (piece, start) == (number, at) and (length == packing.SEQUENCE_TOKENS or piece == 0)
            at += length
        assert at == len(ids[k])
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_exchanges_empty_bins_that_best_fit_leaves():
    pick = random.Random(4)
    lengths = sorted((pick.randint(600, 800) for _ in range(1500)), reverse=True)
    before = packing.best_fit(lengths, 2048)
    after = packing.drain([list(b) for b in before], lengths, 2048)
    assert sorted(p for b in after for p in b) == list(range(1500))
    assert max(sum(lengths[p] for p in b) for b in after) <= 2048
    assert len(after) < 0.97 * len(before)
