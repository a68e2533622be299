"""Text quality: a linear classifier on n-gram indicators scaled by class log-count ratios.

Naive Bayes statistics say how much more often an n-gram occurs in good than in
poor texts; a support vector machine with hinge loss, fitted by dual coordinate
descent, weighs the indicators scaled by those log-count ratios. N-grams are
taken over letters (four bytes), over words, and over the shapes of words
(capitals, attached symbols, a repeat of the previous word), which catch
shouting, symbol noise, tables and repetition in any language.

The model is fitted on a bounded sample of labelled texts and applied to all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from panelforge.llm.tables import map_texts, read_table
from panelforge.llm.words import NOT_SPACE, mix, shingle_hashes, span_hashes, text_bytes, word_spans

# Hash buckets for indicators.
BUCKETS = 1 << 18
# Labelled documents the model is fitted on; more labels than this are sampled by a hash of the identifier.
TRAINING_DOCUMENTS = 6000
# Texts scoring at least this are accepted.
ACCEPT_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Weight of each indicator, and the line that maps margins to log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _shapes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A small code per word: kind of first, second and last byte, length class, and whether it repeats its neighbour."""
    kind = np.full(256, 1, dtype=np.uint64)
    kind[65:91], kind[48:58], kind[128:] = 2, 3, 4
    for k, symbol in enumerate(b"!?.,;:|#$%&*()[]{}<>=+-_/\\\"'@^~`"):
        kind[symbol] = 5 + k
    kind[97:123] = 1
    length = np.minimum(ends - starts, 12).astype(np.uint64) // np.uint64(4)
    repeats = np.zeros(len(words), dtype=np.uint64)
    repeats[1:] = words[1:] == words[:-1]
    repeats[first[:-1][first[:-1] < len(words)]] = 0
    second = kind[raw[np.minimum(starts + 1, ends - 1)]]
    code = kind[raw[starts]]
    for part in (second, kind[raw[ends - 1]], length, repeats):
        code = code * np.uint64(64) + part
    return mix(code + np.uint64(1))


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of each text, one text after the other, and where each begins."""
    raw, offsets = text_bytes(texts)
    starts, ends = word_spans(raw, offsets, NOT_SPACE)
    words, first = span_hashes(raw, starts, ends), np.searchsorted(starts, offsets)
    parts = []
    if len(starts):
        shapes = _shapes(raw, starts, ends, words, first)
        for salt, (tokens, size) in enumerate([(words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 4)]):
            made, begin = shingle_hashes(tokens, first, size)
            parts.append((mix(made + np.uint64(salt)) % np.uint64(BUCKETS), begin))
    if len(raw) >= 4:
        letters = raw.astype(np.uint64)
        grams = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24
        begin = np.minimum(offsets, len(grams))
        parts.append((mix(grams + np.uint64(1 << 40)) % np.uint64(BUCKETS), begin))
    out, sizes = [], []
    seen = np.zeros(BUCKETS, dtype=bool)
    for row in range(len(offsets) - 1):
        for buckets, begin in parts:
            seen[buckets[begin[row] : begin[row + 1]].astype(np.int64)] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        out.append(found)
        sizes.append(len(found))
    return (np.concatenate(out) if out else np.empty(0, np.int64)), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _margins(weights: np.ndarray, bias: float, found: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Mean weight of a text's indicators, scaled by the root of their number; the bias alone for an empty text."""
    sums = np.concatenate([[0.0], np.cumsum(weights[found])])
    return (sums[begin[1:]] - sums[begin[:-1]]) / np.sqrt(np.maximum(1, np.diff(begin))) + bias


def fit_quality(rows: list[np.ndarray], labels: np.ndarray, penalty: float = 1.0, epochs: int = 12) -> QualityModel:
    """Fit on the indicator lists of labelled texts; every fifth text only calibrates the score.

    With no texts, or of one class only, the score is the smoothed share of good texts.
    """
    labels = np.asarray(labels)
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = QualityModel(np.zeros(BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(labels)) % 5 == 4
    if len(set(labels[~held].tolist())) < 2:
        return prior
    counts = np.ones((2, BUCKETS))
    for found, label, out in zip(rows, labels, held, strict=True):
        if not out:
            counts[int(label), found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    # Dual coordinate descent: one multiplier per text, between 0 and its class's penalty.
    weights, bias = np.zeros(BUCKETS), 0.0
    train = [k for k in np.flatnonzero(~held) if len(rows[k])]
    sign = np.where(labels == 1, 1.0, -1.0)
    norm = {k: float(np.square(ratio[rows[k]]).sum()) / len(rows[k]) + 1.0 for k in train}
    balance = len(labels) / (2.0 * np.maximum(1, np.bincount(labels.astype(int), minlength=2)))
    alpha = np.zeros(len(labels))
    random = np.random.default_rng(11)
    for _ in range(epochs):
        for k in random.permutation(train):
            value = ratio[rows[k]] / np.sqrt(len(rows[k]))  # made anew each time, to hold the sample only once
            gradient = sign[k] * (weights[rows[k]] @ value + bias) - 1.0
            new = min(max(alpha[k] - gradient / norm[k], 0.0), penalty * balance[int(labels[k])])
            if new != alpha[k]:
                step = (new - alpha[k]) * sign[k]
                weights[rows[k]] += step * value
                bias += step
                alpha[k] = new

    weights *= ratio
    held_rows = [rows[k] for k in np.flatnonzero(held)]
    begin = np.concatenate([[0], np.cumsum([len(r) for r in held_rows])]).astype(np.int64)
    margins = _margins(weights, bias, np.concatenate([*held_rows, np.empty(0, np.int64)]).astype(np.int64), begin)
    slope, offset = _calibrated(margins, labels[held])
    return QualityModel(weights, bias, slope, offset)


def _calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic line through held-back margins, by Newton's method with a small ridge."""
    line = np.array([1.0, 0.0])
    inputs = np.column_stack([margins, np.ones(len(margins))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        gradient = inputs.T @ (p - labels) + 0.1 * (line - [1.0, 0.0])
        hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        line = line - np.clip(step, -2, 2)
    return max(float(line[0]), 1e-3), float(line[1])


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``limit`` labelled documents, chosen by a hash of their identifiers.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); rows with a null
    in either are left out. Spark extracts the indicators; the bounded sample's
    lists are what reaches the driver.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .filter("doc_id is not null and quality in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def make():
        def found(batch: pa.Array) -> list[pa.Array]:
            buckets, begin = indicators(batch)
            return [pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(buckets, pa.int32()))]

        return found

    fields = StructType([StructField("indicators", ArrayType(IntegerType()))])
    sample = map_texts(texts, "text", ["doc_id", "quality"], make, fields).select("document.*", "indicators").toArrow()
    order = np.argsort(np.asarray(sample["doc_id"].to_pylist(), dtype=object).astype(str), kind="stable")
    lists = sample["indicators"].combine_chunks()
    values, begin = lists.values.to_numpy(), lists.offsets.to_numpy()
    rows = [values[begin[k] : begin[k + 1]] for k in order]
    return fit_quality(rows, sample["quality"].to_numpy()[order])


def score_quality(docs: DataFrame, model: QualityModel, carry: list[str], text_column: str = "text") -> DataFrame:
    """Probability that each whole text is good, as ``score`` beside a ``document`` struct of the carried columns.

    A null text counts as empty; empty texts all get the same score. Rows never
    depend on each other, so repeats score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        m = shared.value

        def score(texts: pa.Array) -> list[pa.Array]:
            margins = _margins(m.weights, m.bias, *indicators(texts))
            return [pa.array(1 / (1 + np.exp(-np.clip(m.slope * margins + m.offset, -30, 30))))]

        return score

    return map_texts(docs, text_column, carry, make, StructType([StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, spark: SparkSession, tables_dir: str) -> QualityModel:
    return train_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document, from labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, quality_model(docs, spark, tables_dir), ["doc_id"])
    return scored.select(
        "document.doc_id",
        held_out("document.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )


def keep_good_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs``, in all its columns, without the texts scored below ``ACCEPT_SCORE``."""
    return score_quality(docs, model, docs.columns).filter(F.col("score") >= ACCEPT_SCORE).select("document.*")
