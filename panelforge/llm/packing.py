"""Packing tokenized documents into fixed-length training sequences.

Documents become token pieces no longer than a sequence. Pieces are dealt into
groups of bounded size by a hash, and each group is packed on its own: first by
best fit, largest first, then by a local search that moves pieces and swaps one
for one or two for one between sequences with room left. A change is made only
if it raises the sum of squared fills, which drains the emptiest sequences
until they can be dropped.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from panelforge.llm.chunks import ChunkTokens
from panelforge.llm.tables import map_texts, read_table, stored

SEQUENCE_TOKENS = 2048
# Follows every document.
END_ID = 0
# Pieces packed together in one task. A group leaves at most a few sequences underfull.
GROUP_PIECES = 20_000


def token_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every whole document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and then ``END_ID``; a null text counts as
    empty. One longer than a sequence is cut from its end into full pieces, so
    that only its first may be shorter.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokens = ChunkTokens(lambda chunks: [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])

        def pieces(texts: pa.Array) -> list[pa.Array]:
            ids, begin = tokens(texts)
            rows: list[tuple[int, int, int, int]] = []
            counts = []
            for k in range(len(texts)):
                document = np.append(ids[begin[k] : begin[k + 1]], END_ID).astype("<u4")
                first = len(document) % SEQUENCE_TOKENS or SEQUENCE_TOKENS
                bounds = [0, *range(first, len(document) + 1, SEQUENCE_TOKENS)]
                counts.append(len(bounds) - 1)
                rows += [(p, s, e - s, zlib.crc32(document[s:e])) for p, (s, e) in enumerate(zip(bounds, bounds[1:]))]
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], _PIECE_FIELDS)
            return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), structs)]

        return pieces

    piece = StructType([StructField(name, LongType()) for name in _PIECE_FIELDS])
    fields = StructType([StructField("pieces", ArrayType(piece))])
    made = map_texts(docs, text_column, [id_column], make, fields, slice_bytes=4 << 20)
    return made.select(F.col(f"document.`{id_column}`").alias("doc_id"), F.explode("pieces").alias("p")).select(
        "doc_id", F.col("p.piece").cast("int").alias("piece"), "p.start", "p.length", "p.ids_crc32"
    )


_PIECE_FIELDS = ["piece", "start", "length", "ids_crc32"]


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Put each piece, in the order given, where it leaves the least room; returns the piece numbers of each bin."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has room r
    for piece, length in enumerate(lengths):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            where = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, where = size, len(bins)
            bins.append([])
        bins[where].append(piece)
        if room > length:
            by_room.setdefault(room - length, []).append(where)
            rooms |= 1 << (room - length)
    return bins


def _choices(pieces: list[int], lengths: list[int]) -> list[tuple[int, ...]]:
    """Every way to take one or two of the pieces, as far as lengths differ.

    The different lengths of one bin are few, since they add up to its size at most.
    """
    by_length: dict[int, list[int]] = {}
    for p in sorted(pieces):
        by_length.setdefault(lengths[p], []).append(p)
    some = [same[0] for same in by_length.values()]
    twins = [(same[0], same[1]) for same in by_length.values() if len(same) > 1]
    return [*((p,) for p in some), *twins, *((p, q) for k, p in enumerate(some) for q in some[k + 1 :])]


class _Underfull:
    """Bins with room left, and what each could take if it gave up none, one or two of its pieces.

    An option is the room that a bin then has, and the length that it gives up.
    For each room, ``least`` holds the smallest length given up, so the best
    exchange for a piece is found by one look along the rooms.
    """

    def __init__(self, bins: list[list[int]], lengths: list[int], size: int):
        self.bins, self.lengths, self.size = bins, lengths, size
        # The options by room, those that give up two pieces apart: (length given up, bin, pieces given up).
        self.options: list[list[list[tuple[int, int, tuple[int, ...]]]]] = [[[] for _ in range(size + 1)] for _ in range(2)]
        self.least = np.full((2, size + 1), size + 1)

    def room(self, at: int) -> int:
        return self.size - sum(self.lengths[p] for p in self.bins[at])

    def _change(self, at: int, change: Callable[[list, tuple], None]) -> None:
        room = self.room(at)
        if not room:
            return
        for out in [(), *_choices(self.bins[at], self.lengths)]:
            back = sum(self.lengths[p] for p in out)
            pair = int(len(out) == 2)
            same = self.options[pair][room + back]
            change(same, (back, at, out))
            self.least[pair, room + back] = same[0][0] if same else self.size + 1

    def add(self, at: int) -> None:
        self._change(at, insort)

    def remove(self, at: int) -> None:
        self._change(at, lambda same, option: same.pop(bisect_left(same, option)))

    def best(self, given: tuple[int, ...], fill: int) -> tuple[int, int, tuple[int, ...]] | None:
        """The exchange for ``given``, out of a bin filled by ``fill``, that fills another bin most.

        Returns the room left there, the bin and the pieces it gives up. Both
        bins' squared fills rise in sum exactly when the other bin ends fuller
        than either was. At most three pieces change places.
        """
        length = sum(self.lengths[p] for p in given)
        kinds = self.least[: 3 - len(given), length : length + self.size - fill] < length
        fitting = kinds.any(axis=0)
        left = int(fitting.argmax()) if len(fitting) else 0
        if not len(fitting) or not fitting[left]:
            return None
        _, at, out = self.options[int(kinds[:, left].argmax())][length + left][0]
        return left, at, out


def drain(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty bins, the least filled first, by moves and swaps that raise the sum of squared fills."""
    under = _Underfull(bins, lengths, size)
    order = sorted((k for k in range(len(bins)) if under.room(k)), key=under.room, reverse=True)
    for at in order:
        under.add(at)
    free = sum(under.room(k) for k in order)
    for at in order:
        if free < size:  # no bin can be saved any more
            break
        under.remove(at)
        while bins[at]:
            fill = size - under.room(at)
            found = ((given, option) for given in _choices(bins[at], lengths) if (option := under.best(given, fill)))
            best = min(found, key=lambda f: (f[1][0], f), default=None)
            if best is None:
                break
            given, (_, other, out) = best
            under.remove(other)
            bins[other] = [p for p in bins[other] if p not in out] + list(given)
            bins[at] = [p for p in bins[at] if p not in given] + list(out)
            under.add(other)
        if bins[at]:
            under.add(at)
        else:
            free -= size
    return [b for b in bins if b]


def _pack_group(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=False, kind="stable").reset_index(drop=True)
    lengths = pieces["length"].tolist()
    bins = drain(best_fit(lengths, SEQUENCE_TOKENS), lengths, SEQUENCE_TOKENS)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, members in enumerate(bins):
        at = 0
        for piece in members:
            sequence[piece], offset[piece] = number, at
            at += lengths[piece]
    return pieces.assign(sequence_id=pieces["pack"].astype("int64") * 2**32 + sequence, offset=offset).drop(columns="pack")


def pack(pieces: DataFrame) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset``, without gaps from 0.

    No piece may be longer than a sequence. An empty table gives an empty
    result; repeated rows are packed as often as they occur.
    """
    pieces = stored(pieces, "token-pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("pack").applyInPandas(_pack_group, schema)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Layout of all documents in training sequences."""
    return pack(token_pieces(docs, tokenizer_path()))


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
