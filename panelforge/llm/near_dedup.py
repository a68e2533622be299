"""Near-duplicate documents: MinHash bands, odd sketches and exact confirmation.

A document is its set of distinct five-word shingles. Documents are linked when
their sets' Jaccard similarity reaches the threshold, and every link is
confirmed on the full sets.

1. Each document gets MinHash samples. Groups of samples are the keys of bands;
   all samples folded into a parity bitmap are its odd sketch, whose
   differing bits estimate a high similarity closely.
2. Documents with equal sets become one node.
3. In each band bucket, every node is held against the bucket's smallest node
   only, so a bucket of any size gives as many pairs as it has members. The
   sketches sort out hopeless pairs; the rest are confirmed.
4. Where a bucket still spans several components, the nodes outside its largest
   component are held against all others of the bucket. There a second parity
   bitmap, over the whole set, bounds how many shingles two sets differ in, so
   few pairs short of a link go on to be confirmed.
5. A bucket too large for that, as pages made from one template give, is first
   divided: its nodes meet only where they share one of their rarest shingles,
   which linked sets always do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from panelforge.llm.components import components
from panelforge.llm.tables import map_texts, read_table, small_enough, stored
from panelforge.llm.words import NOT_SPACE, distinct, hashed_words, mix, shingle_hashes

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
# 32 bands of 4 samples: a pair at the threshold shares none with a probability of 6 in a million.
BANDS, BAND_ROWS = 32, 4
SKETCH_BITS = 512
# Sketched similarity below which a pair is not confirmed: five standard errors under the threshold.
HOPELESS = 0.5
# Bits of the parity bitmap over a whole set.
PARITY_BITS = 2048
# Nodes of one group compared with as many others in one task.
BLOCK_NODES = 2048
# Buckets with more nodes are divided by rare shingles. Below, blocks copy a node fewer times than a usual
# text has rare shingles, and so cost less.
CROWDED_NODES = 32 * BLOCK_NODES
# Counters of how frequent shingles are. Several shingles share one, which may cost time but no link.
FREQUENCY_COUNTERS = 1 << 18

_SAMPLES = BANDS * BAND_ROWS
_MULTIPLIERS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each set begins."""
    shingles, begin = shingle_hashes(*hashed_words(texts, NOT_SPACE), SHINGLE_WORDS)
    sets = [distinct(shingles[begin[k] : begin[k + 1]]) for k in range(len(texts))]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)])


def _identities(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """128 bits that equal sets share: two sums over their elements."""
    out = np.zeros((len(begin) - 1, 2), dtype=np.uint64)
    rows = np.flatnonzero(np.diff(begin))
    if len(rows):
        for k, salt in enumerate((0, 0x5851F42D4C957F2D)):
            out[rows, k] = np.add.reduceat(mix(values ^ np.uint64(salt)), begin[:-1][rows])
    return pa.array([row.tobytes() for row in out], pa.binary())


def _signatures(texts: pa.Array) -> list[pa.Array]:
    """Set size, set identity, band keys and odd sketch of each text."""
    values, begin = shingle_sets(texts)
    sizes = np.diff(begin)
    rows = np.flatnonzero(sizes)
    keys = np.zeros((len(texts), BANDS), dtype=np.uint64)
    bits = np.zeros((len(texts), SKETCH_BITS), dtype=bool)
    if len(rows):
        at = begin[:-1][rows]
        for k in range(_SAMPLES):
            least = np.minimum.reduceat(values * _MULTIPLIERS[k], at)
            keys[rows, k // BAND_ROWS] = mix(keys[rows, k // BAND_ROWS] + mix(least) + np.uint64(k))
            bits[rows, (mix(least + np.uint64(k)) % np.uint64(SKETCH_BITS)).astype(np.int64)] ^= True
    sketches = np.packbits(bits, axis=1)
    place = np.repeat(np.arange(len(texts)), sizes) * PARITY_BITS + (values % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(place, minlength=len(texts) * PARITY_BITS).reshape(-1, PARITY_BITS) & 1
    parities = np.packbits(odd.astype(bool), axis=1)
    has_set = np.repeat(sizes > 0, BANDS)
    key_begin = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
    return [
        pa.array(sizes, pa.int64()),
        _identities(values, begin),
        pa.ListArray.from_arrays(pa.array(key_begin, pa.int32()), pa.array(keys.ravel()[has_set].view(np.int64))),
        pa.array([row.tobytes() for row in sketches], pa.binary()),
        pa.array([row.tobytes() for row in parities], pa.binary()),
    ]


_SIGNATURE = StructType([
    StructField("n_shingles", LongType()),
    StructField("identity", BinaryType()),
    StructField("bands", ArrayType(LongType())),
    StructField("sketch", BinaryType()),
    StructField("parity", BinaryType()),
])


def similarity(differing: np.ndarray) -> np.ndarray:
    """Jaccard similarity that the number of differing sketch bits suggests."""
    apart = np.minimum(2.0 * differing / SKETCH_BITS, 0.999)
    return 1.0 + np.log1p(-apart) * SKETCH_BITS / (4.0 * _SAMPLES)


# The largest number of differing bits that is not hopeless.
MOST_DIFFERING = int(np.flatnonzero(similarity(np.arange(SKETCH_BITS // 2)) >= HOPELESS)[-1])


def _may_reach(differing: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes in sum, whose parity bitmaps differ so much, may reach the threshold.

    Every differing bit takes a shingle that only one set has, so this never
    turns down a pair that does.
    """
    return differing * (100 + THRESHOLD_PERCENT) <= sizes * (100 - THRESHOLD_PERCENT)


def rarest_shingles(shingles: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set, rarest first, and how many of them count if the set is a link's smaller one.

    Two linked sets always have a shingle in common that is among the larger
    one's rarest and among the first of the smaller one's. The larger set shares
    at least the threshold of its shingles, the smaller one even more, so what
    they leave out is too short to hold all that each has before the first
    common one.
    """
    size = len(shingles)
    order = np.lexsort((shingles, frequency[shingles % np.uint64(FREQUENCY_COUNTERS)]))
    shared = -(-THRESHOLD_PERCENT * size // 100)
    shared_as_smaller = -(-2 * THRESHOLD_PERCENT * size // (100 + THRESHOLD_PERCENT))
    return shingles[order[: size - shared + 1]], size - shared_as_smaller + 1


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs across components within blocks; rows come sorted by block, the compared nodes first."""
    held: list[tuple] = []
    block = None

    def pairs(rows: list[tuple]) -> pa.RecordBatch:
        left, right = [r for r in rows if r[0]], [r for r in rows if not r[0]]
        made = []
        if left and right:
            (node, component, size), (nodes, components_, sizes) = (
                [np.array([r[k] for r in side]) for k in (1, 2, 3)] for side in (left, right)
            )
            (sketch, parity), (sketches, parities) = (
                [np.frombuffer(b"".join(r[k] for r in side), np.uint64).reshape(len(side), -1) for k in (4, 5)]
                for side in (left, right)
            )
            for k in range(len(left)):
                near = np.flatnonzero(
                    (np.bitwise_count(sketches ^ sketch[k]).sum(axis=1) <= MOST_DIFFERING)
                    & (components_ != component[k])
                )
                differing = np.bitwise_count(parities[near] ^ parity[k]).sum(axis=1)
                near = near[_may_reach(differing, sizes[near] + size[k])]
                made += [(node[k], other) for other in nodes[near]]
        columns = np.array(made, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["node", "low"])

    for batch in batches:
        for key, i, j, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if (key, i, j) != block and held:
                yield pairs(held)
                held = []
            block = (key, i, j)
            held.append(tuple(row))
    if held:
        yield pairs(held)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("node"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("low"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    joined = pairs.join(left, "node").join(right, "low")
    either = F.size("left") + F.size("right") - common
    return joined.filter(100 * common >= THRESHOLD_PERCENT * either).select("node", "low")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link near-duplicate documents and name each one's component.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest identifier reachable over links, the row's own included) and
    ``kept`` (true where the two are equal). Texts without words, null ones
    included, are linked with nothing, and so are rows without identifier,
    which have a null ``component_id`` and are kept. Rows that repeat an
    identifier all stay or all go if their texts are linked. An empty table
    gives an empty result.
    """
    signed = stored(
        map_texts(docs, text_column, [id_column], lambda: _signatures, _SIGNATURE).select(
            F.col(f"document.`{id_column}`").alias("doc_id"), *[f.name for f in _SIGNATURE]
        ),
        "near-signatures",
    )
    # One node for each distinct set, numbered as it is stored.
    nodes = stored(
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("identity")
        .agg(F.min("doc_id").alias("least_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
             F.first("parity").alias("parity"), F.first("n_shingles").alias("size"))
        .withColumn("node", F.monotonically_increasing_id()),
        "near-nodes",
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("node").alias("low"), F.count("*").alias("members")).filter("members > 1")
    members = stored(banded.join(heads, "band").select("band", "node", "low"), "near-buckets")

    pairs = members.filter("node <> low").select("node", "low").distinct()
    sketched = pairs.join(nodes.select("node", "sketch"), "node").join(
        nodes.select(F.col("node").alias("low"), F.col("sketch").alias("low_sketch")), "low"
    )
    pairs = stored(sketched.filter(_differing("sketch", "low_sketch") <= MOST_DIFFERING).select("node", "low"), "near-pairs")

    sets = _sets_of(docs, id_column, text_column, nodes, members.select("node").distinct())
    links = stored(_confirmed(pairs, sets), "near-links")
    found = components(links)
    rest = _remaining_pairs(members, found, nodes, sets).join(pairs, ["node", "low"], "left_anti")
    more = stored(_confirmed(stored(rest, "near-rest"), sets), "near-links")
    if not more.isEmpty():
        found = components(links.unionByName(more))

    # A component's identifier is the smallest of its documents, not of its nodes.
    labelled = nodes.select("identity", "node", "least_id").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    least = found.join(nodes, "node").groupBy("component").agg(F.min("least_id").alias("other_id"))
    roots = least.join(nodes.select(F.col("node").alias("component"), "least_id"), "component").select(
        "component", F.least("least_id", "other_id").alias("component_id")
    )
    named = labelled.join(roots, "component", "left").select(
        "identity", F.coalesce("component_id", "least_id").alias("component_id")
    )
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component_id = F.when(linked, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "identity")
        .join(named, "identity", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _differing(left: str, right: str) -> Column:
    """Number of differing bits of two sketches."""
    count = F.lit(0)
    for k in range(0, SKETCH_BITS // 8, 8):
        words = [F.conv(F.hex(F.substring(s, k + 1, 8)), 16, -10).cast("long") for s in (left, right)]
        count = count + F.bit_count(words[0].bitwiseXOR(words[1]))
    return count


def _sets_of(docs: DataFrame, id_column: str, text_column: str, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the wanted nodes, read again from one document of each."""
    chosen = stored(nodes.join(wanted, "node", "left_semi").select("node", "identity", "least_id"), "near-wanted")
    texts = docs.select(docs[f"`{id_column}`"].alias("least_id"), docs[f"`{text_column}`"].alias("text"))
    rows = texts.join(small_enough(chosen, chosen.count()), "least_id").select("node", "identity", "text")

    def make():
        def sets(batch: pa.Array) -> list[pa.Array]:
            values, begin = shingle_sets(batch)
            shingles = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(values.view(np.int64)))
            return [_identities(values, begin), shingles]

        return sets

    fields = StructType([StructField("own_identity", BinaryType()), StructField("shingles", ArrayType(LongType()))])
    made = map_texts(rows, "text", ["node", "identity"], make, fields)
    own = F.col("document.identity") == F.col("own_identity")  # an identifier may repeat with another text
    return stored(made.filter(own).select("document.node", "shingles"), "near-sets")


def _open_groups(groups: DataFrame, found: DataFrame) -> DataFrame:
    """The rows ``key``, ``node`` of groups that span several components, with the sizes of their groups."""
    placed = groups.join(found, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("held"))
    spans = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("held", "component")).alias("main"),
        F.sum("held").alias("members"),
        F.max("held").alias("most"),
        F.count("*").alias("components"),
    )
    return placed.join(spans.filter("components > 1").drop("components"), "key")


def _rare_shingle_groups(sets: DataFrame) -> DataFrame:
    """Nodes grouped by their rarest shingles: linked ones share a group (``key``)."""
    counter = F.col("shingle").bitwiseAND(F.lit(FREQUENCY_COUNTERS - 1))
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(counter.alias("counter")).count().toArrow()
    frequency = np.zeros(FREQUENCY_COUNTERS, dtype=np.int64)
    frequency[counted["counter"].to_numpy()] = counted["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [rarest_shingles(s.values.to_numpy().view(np.uint64), shared.value) for s in batch.column(1)]
            counts = [len(keys) for keys, _ in made]
            columns = [
                np.repeat(batch.column(0).to_numpy(), counts),
                np.concatenate([np.empty(0, np.uint64), *[keys for keys, _ in made]]).view(np.int64),
                np.concatenate([np.empty(0, bool), *[np.arange(len(keys)) < first for keys, first in made]]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "key", "first"])

    rows = stored(sets.select("node", "shingles").mapInArrow(rarest, "node long, key long, first boolean"), "near-rare")
    met = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("first").alias("any_first")).filter("n > 1 and any_first")
    return rows.join(met, "key", "left_semi").select("key", "node")


def _remaining_pairs(members: DataFrame, found: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Possible links between different components that share a bucket."""
    buckets = stored(_open_groups(members.select(F.col("band").alias("key"), "node"), found).filter("members > 2"), "near-open")
    crowded = buckets.filter(F.col("members") > CROWDED_NODES)
    rows = buckets.filter(F.col("members") <= CROWDED_NODES)
    if not crowded.isEmpty():
        wanted = sets.join(crowded.select("node").distinct(), "node", "left_semi")
        rows = rows.unionByName(_open_groups(_rare_shingle_groups(wanted), found))
    rows = rows.join(nodes.select("node", F.col("size").alias("n"), "sketch", "parity"), "node")
    blocks = F.ceil(F.col("members") / BLOCK_NODES).cast("int")
    others = F.ceil((F.col("members") - F.col("most")) / BLOCK_NODES).cast("int")
    spread = F.xxhash64("node")
    columns = ["node", "component", "n", "sketch", "parity"]
    compared = rows.filter("component <> main").select(
        "key", F.pmod(spread, others).cast("int").alias("i"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("j"),
        F.lit(True).alias("compared"), *columns)
    against = rows.select(
        "key", F.explode(F.sequence(F.lit(0), others - 1)).alias("i"), F.pmod(spread, blocks).cast("int").alias("j"),
        F.lit(False).alias("compared"), *columns)
    schema = StructType([StructField("node", LongType()), StructField("low", LongType())])
    pairs = (
        compared.unionByName(against)
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j")
        .mapInArrow(_block_pairs, schema)
    )
    return pairs.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")).distinct()


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component and shingle count of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, in all its columns, with one document of each near-duplicate component."""
    dropped = stored(near_duplicates(docs).filter("not kept").select("doc_id").distinct(), "near-dropped")
    return docs.join(small_enough(dropped, dropped.count()), "doc_id", "left_anti").select(docs.columns)
