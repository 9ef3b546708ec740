"""SentencePiece encoding that keeps the source bytes of every piece.

A text is normalised by longest matching prefix through the model's compiled
character map, and every normalised byte records the source bytes it came
from. The library then merges the normalised text into pieces, whose widths
lead back through that record to the source.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from snapstar.llm.words import chunks

SPACE = "▁"
#: Characters encoded before a batch of results is handed on.
BATCH_CHARS = 1 << 20

ENCODED = "ids array<int>, piece_starts array<int>, piece_ends array<int>, decoded string"


class CharacterMap:
    """Longest-prefix replacement through a compiled double-array trie."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.results = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """(bytes replaced, replacement) for the longest entry found at ``at``; (0, b"") if none."""
        if not self.units:
            return 0, b""
        offset = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node, best = offset(self.units[0]), (0, b"")
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= offset(unit)
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                best = i + 1 - at, self.results[start : self.results.index(b"\0", start)]
        return best


class PieceEncoder:
    """One model, ready to encode and decode texts."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if not proto.trainer_spec.byte_fallback or not rules.escape_whitespaces:
            raise ValueError("the model must have byte fallback and escape white space")
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.collapse, self.prefix = rules.remove_extra_whitespaces, rules.add_dummy_prefix
        self.widths = np.array([1 if p.type == 6 else len(p.piece.encode()) for p in proto.pieces], np.int64)
        # Merges only: the text it gets is normalised already.
        rules.precompiled_charsmap = b""
        rules.remove_extra_whitespaces = rules.add_dummy_prefix = False
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalise(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """(normalised text, source start, source end) with one source range for each normalised byte."""
        data = text.encode("utf-8", "surrogatepass")
        if not self.map.units and not self.collapse:
            raw = np.frombuffer(data, np.uint8)
            at = np.repeat(np.arange(len(raw), dtype=np.int32), np.where(raw == 0x20, 3, 1))
            first = np.zeros(3 if self.prefix and data else 0, np.int32)
            return (SPACE if len(first) else "") + text.replace(" ", SPACE), np.concatenate([first, at]), np.concatenate([first, at + 1])
        parts: list[tuple[bytes, int, int]] = []
        at = 0
        while at < len(data):
            width, out = self.map.longest(data, at)
            if not width:
                width = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
                out = data[at : at + width]
            if self.collapse and (not parts or parts[-1][0].endswith(b" ")):
                out = out.lstrip(b" ")
            if out:
                parts.append((out, at, at + width))
            at += width
        while self.collapse and parts and parts[-1][0].endswith(b" "):
            out, start, end = parts.pop()
            if out := out.rstrip(b" "):
                parts.append((out, start, end))
        if parts and self.prefix:
            parts.insert(0, (b" ", parts[0][1], parts[0][1]))
        parts = [(out.replace(b" ", SPACE.encode()), start, end) for out, start, end in parts]
        widths = [len(out) for out, _, _ in parts]
        spread = lambda i: np.repeat(np.array([p[i] for p in parts], np.int64), widths)
        return b"".join(p[0] for p in parts).decode("utf-8", "replace"), spread(1), spread(2)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """For each text its ids and the source byte range of every piece."""
        normal = [self.normalise(t) for t in texts]
        merged = self.merger.encode([n[0] for n in normal], num_threads=1)
        for ids, (_, start, end) in zip(merged, normal, strict=True):
            widths = self.widths[np.array(ids, np.int32)]
            stop = np.cumsum(widths)
            yield ids, start[stop - widths], end[stop - 1]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(documents: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every whole text with a SentencePiece model.

    Returns ``key``, ``ids``, the source byte range of each piece
    (``piece_starts``, ``piece_ends``; the end is exclusive) and the ``decoded``
    text. Pieces that stand for single bytes each have that byte as their range.
    A null or empty text has no pieces and decodes to the empty text. Repeated
    rows give repeated results; other columns are ignored.

    The model file (under a few MB) is read by the driver and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for at, group in chunks(batch.column(1).to_pylist(), BATCH_CHARS):
                ids, starts, ends = zip(*encoder.encode([t.decode("utf-8", "surrogatepass") for t in group]), strict=True)
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = [
                    pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))
                    for values in ([i for row in ids for i in row], np.concatenate(starts), np.concatenate(ends))
                ]
                decoded = pa.array(encoder.library.decode(list(ids), num_threads=1), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), *lists, decoded], names=[key, "ids", "piece_starts", "piece_ends", "decoded"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, {ENCODED}")
