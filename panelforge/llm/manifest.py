"""A Merkle manifest of a dataset: one digest for all rows, and for each row a short proof that it belongs.

Rows are the leaves of one tree for each source, and the roots of those trees
are the leaves of the dataset's tree. Every node carries the interval of leaf
places that it covers. A node's parent is the one whose interval contains its
own; to find it by an equi-join, the intervals of a level are bucketed by their
common width. What a parent's interval holds besides the node's own are the
siblings that the proof needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import small_enough, stored
from panelforge.operators.ranking import with_position

# Consecutive nodes that share a parent.
FAN_OUT = 16
# What a document's digest covers, in this order.
DIGESTED = ("doc_id", "source", "lang", "n_chars", "text")

PROOF_TYPE = "array<struct<left:string,right:string>>"


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of all values, each with its length in front, so that no two rows are written alike."""
    written = []
    for value in values:
        text = value.cast("string")
        written.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text), F.lit(":"), text)))
    return _digest(F.concat(*written))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs from the dataset's if the leaf was changed."""
    return F.aggregate(proof, leaf, lambda node, step: _digest(F.concat(step["left"], node, step["right"])))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf to the root and from left to right."""
    return _digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def _bucket(width: int) -> Column:
    return F.floor((F.col("low") - F.col("tree")) / width)


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes that each cover up to ``width`` leaves of their tree, with their ``children``."""
    child = F.struct("low", "high", "digest")
    return (
        nodes.where(F.col("size") > width // FAN_OUT)  # a node alone on its level is the root
        .groupBy("tree", "size", _bucket(width).alias("bucket"))
        .agg(F.sort_array(F.collect_list(child)).alias("children"))
        .select(
            "tree",
            "size",
            F.col("children")[0]["low"].alias("low"),
            F.element_at("children", -1)["high"].alias("high"),
            _digest(F.array_join("children.digest", "")).alias("digest"),
            "children",
        )
    )


def _with_ancestors(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with their ``proof``: their own siblings, then those of their ancestors."""
    above = parents.select(
        F.col("tree").alias("of"),
        _bucket(width).alias("bucket"),
        F.col("low").alias("from"),
        F.col("high").alias("upto"),
        F.col("children").alias("family"),
        F.col("proof").alias("rest"),
    )
    contains = (
        (F.col("of") == F.col("tree"))
        & (F.col("bucket") == _bucket(width))
        & (F.col("from") <= F.col("low"))
        & (F.col("upto") >= F.col("high"))
    )

    def siblings(side) -> Column:
        return F.array_join(F.transform(F.filter("family", side), lambda c: c["digest"]), "")

    step = F.struct(
        siblings(lambda c: c["high"] <= F.col("low")).alias("left"),
        siblings(lambda c: c["low"] >= F.col("high")).alias("right"),
    )
    proof = F.when(F.col("of").isNull(), F.array().cast(PROOF_TYPE)).otherwise(F.concat(F.array(step), "rest"))
    return nodes.join(above, contains, "left").select(*nodes.columns, proof.alias("proof"))


def _grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with the ``proof`` up to their tree's root, and the roots.

    Leaves come with ``tree`` (the place of the tree's first leaf), ``size``
    (its number of leaves), ``low`` and ``high`` (the interval a node covers) and ``digest``.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, widths = [leaves], [1]
    while widths[-1] < largest:
        widths.append(widths[-1] * FAN_OUT)
        levels.append(stored(_parents(levels[-1], widths[-1]), "manifest-level"))
    roots = None
    for nodes, width in zip(levels, widths):
        # The first level on which the tree has a single node.
        alone = (F.col("size") <= width) & (F.col("size") > width // FAN_OUT)
        found = nodes.where(alone).select("tree", "digest")
        roots = found if roots is None else roots.unionByName(found)
    proven = levels[-1].withColumn("proof", F.array().cast(PROOF_TYPE))
    for nodes, width in zip(reversed(levels[:-1]), reversed(widths)):
        proven = _with_ancestors(nodes, proven, width)
    return proven, roots


def manifest(
    docs: DataFrame,
    carry: list[str],
    digested: tuple[str, ...] = DIGESTED,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """One row for each row of ``docs``, with its place in the dataset's tree.

    Returns ``document`` (a struct of the columns in ``carry``), ``leaf`` (the
    digest of the ``digested`` columns), ``subroot`` (of its source), ``root``
    (of all rows) and ``proof`` (for each level the joined digests ``left`` and
    ``right`` of the node). Leaves are ordered by identifier, sources by their
    bytes, and null comes first in both. Rows with the same identifier are
    ordered by their digests, so the root never depends on how the table is
    stored; rows that are equal throughout have equal leaves and count each.
    A single row is its own root, with an empty proof. An empty table gives no
    rows.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in carry]).alias("document"),
        docs[f"`{source_column}`"].alias("source"),
        docs[f"`{id_column}`"].alias("id"),
        row_digest([docs[f"`{c}`"] for c in digested]).alias("digest"),
    )
    placed = with_position(rows, ["source", "id", "digest"], "low")
    sources = stored(
        placed.groupBy("source").agg(F.min("low").alias("tree"), F.count("*").alias("size")), "manifest-sources"
    )
    n_sources = sources.count()
    named = small_enough(sources.withColumnRenamed("source", "name"), n_sources)
    leaves = placed.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "document", "tree", "size", "low", (F.col("low") + 1).alias("high"), "digest"
    )
    proven, subroots = _grow(leaves)

    # The trees of the sources, in order, are the leaves of one more tree.
    tops = with_position(subroots.withColumnRenamed("tree", "first"), ["first"], "low").select(
        "first", F.lit(0).cast("bigint").alias("tree"), F.lit(n_sources).cast("bigint").alias("size"),
        "low", (F.col("low") + 1).alias("high"), "digest",
    )
    proven_tops, roots = _grow(tops)
    root = roots.first()
    tops = stored(
        proven_tops.select("first", F.col("digest").alias("subroot"), F.col("proof").alias("rest")), "manifest-subroots"
    )
    return proven.join(small_enough(tops, n_sources), F.col("tree") == F.col("first")).select(
        "document",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.concat("proof", "rest").alias("proof"),
    )
