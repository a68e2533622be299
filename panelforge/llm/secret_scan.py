"""Secrets in texts: known formats, and long strings too random to be words.

Candidate strings are unbroken runs of letters, digits and the signs that
encodings use. A window slides over each candidate; the counts of its
characters change by one that enters and one that leaves, and so does its
Shannon entropy. How random is too random depends on the characters a candidate
is made of: hexadecimal digits can't reach what mixed letters reach. Common
harmless forms (identifiers with dashes, file paths, published samples) are on an
allow-list. Everything is computed with Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.tables import read_table

# Known formats, in the order in which spans that begin together are listed.
ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
# Characters of a candidate that are looked at together; a longer one is taken in overlapping pieces.
PIECE = 200

# Classes of candidates, the first that matches counts, and the bits per character from which a window is random.
CHARACTER_CLASSES = (
    (r"^[0-9a-f-]+$|^[0-9A-F-]+$", 3.0),
    (r"^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.6),
    (r"", 3.8),
)

ALLOWED = (
    r"^[^0-9]*$",  # no digit: long words and names joined by signs
    r"^[^A-Za-z]*$",  # no letter: numbers and rules drawn with signs
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # universally unique identifiers
    r"^/?([A-Za-z]+|[0-9]+)([/_-]+([A-Za-z]+|[0-9]+))+/?$",  # paths and names of whole words and numbers
    r"EXAMPLE",  # keys published as samples
)

SPANS_TYPE = "array<struct<start:bigint,rank:int,end:bigint>>"
# Elements summed up at a time, so that long arrays are not copied for every element.
BLOCK = 256


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sums(sizes: Column) -> Column:
    """The sum of all elements before each one, and at the end that of all."""
    zero = F.lit(0).cast("bigint")

    def running(values: Column) -> Column:
        return F.aggregate(values, F.array(zero), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(sizes) / BLOCK).cast("int")), lambda k: running(F.slice(sizes, k * BLOCK + 1, BLOCK))
    )
    return _once(blocks, lambda within: _once(
        running(F.transform(within, lambda b: F.element_at(b, -1))),
        lambda before: F.flatten(F.transform(within, lambda b, k: F.transform(
            F.slice(b, 1, F.greatest(F.size(b) - 1, F.lit(1))), lambda x: x + F.get(before, k)))),
    ))


def _matches(text: Column, pattern: str, rank: int, keep) -> Column:
    """Spans, in code points, of the matches of ``pattern`` for which ``keep`` holds."""
    spans = _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: _once(
        _sums(F.zip_with(
            F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap).cast("bigint")),
            F.transform(found, lambda m: F.char_length(m).cast("bigint")),
            lambda gap, size: gap + F.coalesce(size, F.lit(0)),
        )),
        lambda before: F.filter(
            F.transform(found, lambda m, k: F.struct(
                (F.get(before, k + 1) - F.char_length(m)).alias("start"),
                F.lit(rank).alias("rank"),
                F.when(keep(m), F.get(before, k + 1)).alias("end"),
            )),
            lambda s: s["end"].isNotNull(),
        ),
    ))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS_TYPE))


def _weight(count: Column) -> Column:
    """A character's part in the entropy of a window that holds it ``count`` times."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def _peak(piece: Column) -> Column:
    """The highest entropy, in bits per character, of all windows of ``piece``."""

    def slide(chars: Column) -> Column:
        # State: how often each character code stands in the window, the sum of their weights, and the least sum so far.
        start = F.struct(
            F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least")
        )

        def step(state: Column, at: Column) -> Column:
            enters, leaves = F.ascii(F.get(chars, at)), F.ascii(F.get(chars, at - WINDOW))
            more, fewer = F.get(state["counts"], enters), F.get(state["counts"], leaves)
            changed = F.when(enters.eqNullSafe(leaves), state["sum"]).otherwise(
                state["sum"] + _weight(more + 1) - _weight(more)
                + F.when(leaves.isNotNull(), _weight(fewer - 1) - _weight(fewer)).otherwise(0.0)
            )
            counts = F.transform(state["counts"], lambda n, code: n + (code == enters).cast("int")
                                 - F.coalesce((code == leaves).cast("int"), F.lit(0)))
            return _once(changed, lambda total: F.struct(
                counts.alias("counts"),
                total.alias("sum"),
                F.when(at >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
            ))

        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: s["least"])

    return F.log2(F.lit(float(WINDOW))) - _once(F.split(piece, ""), slide) / WINDOW


def is_random(candidate: Column) -> Column:
    """Whether some window of a candidate string is too random for its class, and the string isn't allowed."""
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | candidate.rlike(form)
    limit = None
    for form, bits in CHARACTER_CLASSES:
        limit = F.when(candidate.rlike(form), bits) if limit is None else limit.when(candidate.rlike(form), bits)
    pieces = F.regexp_extract_all(
        candidate, F.lit(f"(?=(.{{{WINDOW},{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"), F.lit(1)
    )
    return F.when(allowed, False).otherwise(F.exists(pieces, lambda p: _peak(p) >= limit))


def find_secrets(docs: DataFrame, carry: list[str], text_column: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns ``document`` (a struct of the columns in ``carry``) and ``secrets``,
    an array of ``kind`` (see ``KINDS``), ``start`` and ``end`` in code points,
    ordered by start and then kind. Spans of different kinds may overlap. A null
    or empty text has none, repeated rows each get their result, and an empty
    table gives an empty result.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in carry]).alias("document"),
        F.coalesce(docs[f"`{text_column}`"].cast("string"), F.lit("")).alias("text"),
    )
    text = F.col("text")
    found = F.concat(
        _matches(text, ASSIGNED, 0, lambda m: F.char_length(F.regexp_extract(m, ASSIGNED, 2)) >= ASSIGNED_CHARS),
        _matches(text, ACCESS_KEY, 1, lambda m: F.lit(True)),
        _matches(text, HEXADECIMAL, 2, lambda m: F.lit(True)),
        _matches(text, CANDIDATE, 3, is_random),
    )
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return rows.select("document", F.transform(F.array_sort(found), lambda s: F.struct(
        F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")
    )).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many of each known format, and where all are."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), ["doc_id"])

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "document.doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed(of(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
