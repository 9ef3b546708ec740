"""Secrets in running text: fixed patterns, and random strings that tokenise badly.

A vocabulary learned from natural text covers words and names with few tokens,
while a random key needs a token for every one or two characters. A long run of
key characters with fewer characters per token than the limit counts as random,
unless it is a digest of a known length, a UUID or a number. Runs of letters count only
if their case changes often: a word that the vocabulary doesn't know tokenises as badly.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
CHARS_PER_TOKEN = 2.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])|(?:[^a-z]*[a-z]+[A-Z]){3}")
#: Hexadecimal digests of 128, 160, 224, 256, 384 and 512 bits, and UUIDs.
_KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\Z",
    re.IGNORECASE | re.ASCII,
)
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "array<struct<start:int,kind:string,end:int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def find_secrets(text: str, vocabulary: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then by kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    # Random strings are looked for between the fixed spans.
    at, gaps = 0, []
    for start, _, end in sorted(found):
        gaps.append((at, start))
        at = max(at, end)
    for start, end in [*gaps, (at, len(text))]:
        for m in _RUN.finditer(text, start, max(start, end)):
            run = m.group()
            if _MIXED.match(run) and not _KNOWN.match(run) and len(run) < chars_per_token * len(vocabulary.encode_ordinary(run)):
                found.append((m.start(), 3, m.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def _redacted(text: str, spans: list[tuple[int, str, int]]) -> str:
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind} secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(documents: DataFrame, ranks_file: str, text: str = "text", chars_per_token: float = CHARS_PER_TOKEN, into: tuple[str, str] = ("secret_spans", "redacted_text")) -> DataFrame:
    """Add the secrets of each text and the text without them, in the two columns ``into``.

    Spans are in code points with an exclusive end. Those of the fixed patterns
    are always kept; a random string is added only where none of them lies. In
    the redacted text a marker stands for each stretch of overlapping spans. A
    null text counts as empty. Other columns pass through, except that columns
    with the two new names are replaced. ``ranks_file`` is a tiktoken rank file
    (a few MB at most), read by the driver and sent to the tasks.
    """
    with open(ranks_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.drop(*into)
    at = rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            spans = [find_secrets(t, vocabulary, chars_per_token) for t in texts]
            clean = [_redacted(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
            listed = [[dict(zip(("start", "kind", "end"), s, strict=True)) for s in row] for row in spans]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(listed, _SPANS), pa.array(clean, pa.string())], names=[*batch.schema.names, *into]
            )

    schema = rows.withColumns(dict(zip(into, (F.lit(None).cast(SPANS), F.lit("")), strict=True))).schema
    return rows.mapInArrow(run, schema)


def spans_text(spans: F.Column) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
