"""SentencePiece encoding that keeps each piece's place in the original text.

The model's compiled character map rewrites the longest known prefix at each
position. Doing that here, byte by byte alongside the original, records where
every normalised byte comes from; piece boundaries in the normalised text then
lead back to byte spans of the original.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from panelforge.llm.tables import map_texts, read_table

_SPACE = "▁".encode()  # stands for a space in pieces


class CharacterMap:
    """The map a model carries: a double-array trie of byte strings, and the texts they become."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self._texts = compiled[4 + size :]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        units, found, node = self._units, None, 0
        node ^= self._offset(units[0])
        for length in range(1, len(text) - at + 1):
            byte = text[at + length - 1]
            node ^= byte
            if node >= len(units) or units[node] & 0x800000FF != byte:
                break
            unit = units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:  # an entry ends here; its value lies at the node
                found = length, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self._texts[start : self._texts.index(b"\0", start)]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class SpanEncoder:
    """Ids of a text's pieces, and where each piece ends in the original bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        self._map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self._prefix, self._trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self._pieces = SentencePieceProcessor(model_proto=model)
        self._end = self._pieces.eos_id()
        count = len(proto.pieces)
        self._sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], dtype=np.int64)
        assert count == self._pieces.get_piece_size()

    def normalized(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and for each of its bytes and its end the original byte it comes from."""
        end = len(text)
        if self._map is None and not self._trim:
            raw = np.frombuffer(text, np.uint8)
            source = np.repeat(np.arange(len(raw)), np.where(raw == 0x20, len(_SPACE), 1))
            out = text.replace(b" ", _SPACE)
        else:
            parts, source, at = [], [], 0
            while at < len(text):
                known = self._map.longest_prefix(text, at) if self._map else None
                size = known[0] if known else _character_size(text[at])
                new = known[1] if known else text[at : at + size]
                if self._trim and new.startswith(b" ") and (not parts or parts[-1].endswith(_SPACE)):
                    new = new.lstrip(b" ")
                parts.append(new.replace(b" ", _SPACE))
                source += [at] * len(parts[-1])
                at += size
                if not parts[-1]:
                    parts.pop()
            out, source = b"".join(parts), np.array(source, dtype=np.int64)
            while self._trim and out.endswith(_SPACE):
                end = source[-len(_SPACE)]
                out, source = out[: -len(_SPACE)], source[: -len(_SPACE)]
        if self._prefix and out:
            out, source = _SPACE + out, np.concatenate([np.zeros(len(_SPACE), np.int64), source])
        return out, np.append(source, end)

    def __call__(self, text: str) -> tuple[list[int], np.ndarray, str]:
        """Ids with the end id last, the original byte offset at which each piece ends, and the decoded text."""
        ids = self._pieces.encode(text)
        raw = text.encode()
        _, source = self.normalized(raw)
        ends = source[np.minimum(np.cumsum(self._sizes[ids]), len(source) - 1)] if ids else np.empty(0, np.int64)
        ids.append(self._end)
        return ids, np.append(ends, len(raw)), self._pieces.decode(ids)


def _character_size(lead: int) -> int:
    return 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


def encode_pieces(docs: DataFrame, model_file: str, carry: list[str], text_column: str = "text") -> DataFrame:
    """Piece ids of every whole text with an end id, their ends in the original bytes, and the text decoded again.

    Adds ``ids``, ``piece_ends`` (each piece begins where the one before ends)
    and ``decoded`` beside a ``document`` struct of the carried columns. A null
    text counts as empty and has the end id only.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = SpanEncoder(shared.value)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids, ends, decoded = zip(*[encoder(t or "") for t in texts.to_pylist()], strict=True)
            begin = pa.array(np.concatenate([[0], np.cumsum([len(i) for i in ids])]), pa.int32())
            flat = np.fromiter((i for some in ids for i in some), np.int32)
            return [
                pa.ListArray.from_arrays(begin, pa.array(flat)),
                pa.ListArray.from_arrays(begin, pa.array(np.concatenate(ends), pa.int32())),
                pa.array(decoded, pa.string()),
            ]

        return encode

    fields = StructType([
        StructField("ids", ArrayType(IntegerType())),
        StructField("piece_ends", ArrayType(IntegerType())),
        StructField("decoded", StringType()),
    ])
    return map_texts(docs, text_column, carry, make, fields)


def encoded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's pieces, digest of the text decoded from them, and hash of their byte spans.

    An empty or null text has the end id only; repeated rows give repeated rows, an empty table none.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), file, ["doc_id"])
    joined = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return encoded.select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.xxhash64("piece_ends").alias("spans_hash"),
    )
