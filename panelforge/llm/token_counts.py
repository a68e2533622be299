"""Token counts with a shortcut for words that are one token.

Which vocabulary strings become a single token when they stand alone is proved
once, by tokenizing each of them. Pre-tokens found among those count as one;
only the others go through the tokenizer's merges.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelforge.llm.chunks import ChunkTokens
from panelforge.llm.tables import map_texts, read_table
from panelforge.llm.words import text_bytes

# Documents with more tokens than this don't fit one training sequence.
TOKEN_LIMIT = 2048


def whole_tokens(tokenizer) -> frozenset[str]:
    """Pre-tokens, in the vocabulary's own spelling, that the merges turn into exactly one token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    words = {t.removesuffix(suffix) for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith(suffix)}
    return frozenset(w for w in words if w and len(tokenizer.model.tokenize(w)) == 1)


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file's library does, without added special tokens."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str] | None = None):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._whole = whole_tokens(self._tokenizer) if whole is None else whole
        self._chunks = ChunkTokens(self._count_chunks)

    def _count_chunks(self, chunks: list[str]) -> list[list[int]]:
        """One list for each chunk, with its number of tokens as the only element."""
        split, normalizer = self._tokenizer.pre_tokenizer.pre_tokenize_str, self._tokenizer.normalizer
        normalize = normalizer.normalize_str if normalizer else str
        merge, whole, out = self._tokenizer.model.tokenize, self._whole, []
        for chunk in chunks:
            if "<|" in chunk:  # special tokens are the library's own matter
                out.append([len(self._tokenizer.encode(chunk, add_special_tokens=False).ids)])
            else:
                out.append([sum(1 if p in whole else len(merge(p)) for p, _ in split(normalize(chunk)))])
        return out

    def __call__(self, texts: pa.Array) -> np.ndarray:
        counts, begin = self._chunks(texts)
        sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return sums[begin[1:]] - sums[begin[:-1]]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, carry: list[str], text_column: str = "text"
) -> DataFrame:
    """Number of tokens of every whole text, as ``n_tokens`` beside a ``document`` struct of the carried columns.

    A null text counts as empty and has no tokens; repeated rows count alike.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def make():
        counter = TokenCounter(*shared.value)
        return lambda texts: [pa.array(np.diff(text_bytes(texts)[1])), pa.array(counter(texts))]

    fields = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return map_texts(docs, text_column, carry, make, fields, slice_bytes=4 << 20)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read_table(spark, tables_dir, "documents"), file, ["doc_id"])
    return counted.select("document.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
