"""SentencePiece encoding that maps every piece back to the original bytes.

The library turns a text into ids after normalising it.  To know which bytes a
piece came from, the same normalisation is followed here: at each position the
longest prefix that the model's compiled character map knows is replaced, and
the source offset of every normalised byte is recorded.  Piece lengths then
project to byte spans of the original text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from keelson.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁".encode()  # how a model writes a blank
SLICE_BYTES = 1 << 20  # text that a task encodes at once


class CharacterMap:
    """A model's compiled character map: a double-array trie over UTF-8
    prefixes, followed by the replacement strings that its values point to."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.strings = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        if not self.units:
            return None
        units, best = self.units, None
        node = self._child(0)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                best = (i + 1 - at, units[node] & 0x7FFFFFFF)
        if best is None:
            return None
        end = self.strings.index(b"\0", best[1])
        return best[0], self.strings[best[1] : end]

    def _child(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceCodec:
    """A SentencePiece model with offsets.  One per Python process."""

    def __init__(self, path: str):
        spec = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            spec.ParseFromString(f.read())
        self.library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        if not spec.trainer_spec.byte_fallback:
            raise ValueError("spans need a model whose pieces cover every byte (byte fallback)")
        rules = spec.normalizer_spec
        self.dummy_prefix = rules.add_dummy_prefix
        self.squeeze = rules.remove_extra_whitespaces
        self.map = CharacterMap(rules.precompiled_charsmap)
        # Bytes of each piece in the normalised text; control pieces have none.
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.widths = np.array(
            [
                0 if p.type == kinds.CONTROL else 1 if p.type == kinds.BYTE
                else len(p.piece.encode().replace(SPACE, b" "))
                for p in spec.pieces
            ],
            np.int64,
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids with the begin and end ids."""
        ids = self.library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
        return [np.array(x, "<u4") for x in ids]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())

    def align(self, text: bytes) -> np.ndarray | None:
        """Source offset of each normalised byte, and of the end; None when the
        text is unchanged but for the blank that the model puts before it."""
        if not self.map.units and not self.squeeze and SPACE not in text:
            return None
        out, source, at = bytearray(), [], 0
        while at < len(text):
            known = self.map.longest(text, at)
            width = known[0] if known else _width(text[at])
            piece = known[1] if known else text[at : at + width]
            piece = piece.replace(SPACE, b" ")  # a model takes the written blank for one
            for byte in piece:
                if self.squeeze and byte == 32 and (not out or out[-1] == 32):
                    continue
                out.append(byte)
                source.append(at)
            at += width
        end = len(text)
        while self.squeeze and out and out[-1] == 32:
            out.pop()
            end = source.pop()
        return np.array([*source, end], np.int64)

    def ends(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """End of each id's span in the original bytes.  Spans follow each other
        from 0; the begin and end ids, and the blank put first, cover nothing."""
        ends = np.cumsum(self.widths[ids]) - (self.dummy_prefix and len(ids) > 2)
        ends = np.maximum(ends, 0)
        source = self.align(text)
        if source is None:
            return np.minimum(ends, len(text)).astype("<u4")
        return source[np.minimum(ends, len(source) - 1)].astype("<u4")


def _width(first: int) -> int:
    """Bytes of the UTF-8 character that starts with ``first``."""
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about SLICE_BYTES of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start = filled = 0
    for i, size in enumerate(sizes):
        if i > start and filled + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, filled = i, 0
        filled += size + 64  # so that empty texts fill a slice too
    yield batch.slice(start)


def encode_texts(docs: DataFrame, model: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` and ``ends``, both packed as little-endian unsigned
    32-bit integers: the ids with begin and end ids, and where each id's span
    ends in the UTF-8 bytes of the text.

    ``model`` is a path that every executor can read.  A null text counts as
    empty and has only the begin and end ids.  With ``decoded``, a column of
    that name holds the text that the ids stand for, decoded in the same pass.
    Existing columns of these names are replaced.

    A task holds the ids of one slice of its rows at a time, so its memory
    doesn't grow with the length of the texts in a batch.
    """
    added = {"ids": T.BinaryType(), "ends": T.BinaryType()} | ({decoded: T.StringType()} if decoded else {})
    kept = [c for c in docs.columns if c not in added]
    source = "_source"
    while source in docs.columns:
        source += "_"
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias(source))
    new_fields = [T.StructField(c, kind) for c, kind in added.items()]
    schema = T.StructType([*rows.schema.fields[:-1], *new_fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for part in _slices(batch, source) if batch.num_rows else ():
                texts = [t or "" for t in part.column(source).to_pylist()]
                ids = own.encode(texts)
                new = [
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array([own.ends(t.encode(), x).tobytes() for t, x in zip(texts, ids)], pa.binary()),
                ]
                if decoded:
                    new.append(pa.array([own.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=[*kept, *added])

    return rows.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the packed ``ids`` stand for; null ids give null."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        own = codec(model)
        return packed.map(lambda x: None if x is None else own.decode(np.frombuffer(x, "<u4")))

    return encoded.withColumn(into, decode(ids))


def model_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Length and digests of every document's ids and of the text they decode to."""
    model = model or model_path()
    docs = read_table(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text"])
    return encode_texts(docs, model, decoded="decoded").select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2("ends", 256).alias("ends_sha256"),
    )
