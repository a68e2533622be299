"""The dataset manifest against a plain tree built in memory, and what a changed row does to it."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from panelforge.llm.manifest import fold, manifest, proof_digest, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, proof string"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0]


def _rows() -> list[tuple]:
    """One source with most rows, some with one or seventeen, repeated rows, nulls and clashing columns."""
    pick = random.Random(5)
    sources = ["hot"] * 300 + ["é", "z", None, ""] + ["b"] * 17
    rows = [(k, s, None, k % 7, "Tëxt " * pick.randrange(4), "x", None) for k, s in enumerate(sources)]
    pick.shuffle(rows)
    return [*rows, rows[0], (None, "z", "en", None, None, None, None)]


def test_manifest_equals_plain_tree(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest(docs, docs.columns)
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[1], []).append(_leaf(row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: _root(groups[s]) for s in order}
    root = _root([subroots[s] for s in order])
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.folded) == (_leaf(tuple(r.document)), subroots[r.document.source], root, root)


def test_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA).where("doc_id < 40")
    forged = row_digest([F.col("document")[c] if c != "text" else F.lit("forged") for c in docs.columns[:5]])
    seen = manifest(docs, docs.columns).withColumn("folded", fold(forged, F.col("proof")))
    assert seen.where("folded = root").count() == 0


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame(_rows()[:1], SCHEMA)
    row = manifest(docs, ["doc_id"]).withColumn("siblings", proof_digest(F.col("proof"))).first()
    assert row.leaf == row.subroot == row.root
    assert row.siblings == _sha("")
    assert manifest(docs.limit(0), ["doc_id"]).count() == 0
