"""Repeated passages across a corpus: keep the first copy of every long enough window.

A window is a fixed number of consecutive words. It is removed where the same
words start earlier, in a document with a smaller key or further up in the same
one. Comparing every window with every other would move as many hashes as the
corpus has words, so the search narrows first:

1. Of the short word groups inside a window, the one with the smallest hash is
   its anchor. Equal windows have equal anchors, and about one group in nine is
   an anchor at all. Spark counts them.
2. Anchors found twice or more set bits in a filter of bounded size, which is
   sent to all tasks. A full filter only lets more windows through.
3. Windows whose anchor passes the filter are hashed whole, and Spark finds the
   smallest key for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.llm.membership import hash_bits, may_hold
from snapstar.llm.words import chunks, hash_words, window_hashes
from snapstar.session import reliable_checkpoint

WINDOW = 20
ANCHOR_WORDS = 5


def anchors(words: np.ndarray, window: int, size: int = ANCHOR_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of the anchor of every window of the text."""
    groups = window_hashes(words, size, 0xA24BAED4963EE407)
    if len(words) < window:
        return np.zeros(0, np.int64), groups[:0]
    place = np.lib.stride_tricks.sliding_window_view(groups, window - size + 1).argmin(axis=1)
    place += np.arange(len(place))
    return place, groups[place]


def _first_here(hashes: np.ndarray) -> np.ndarray:
    """Sorted positions at which a value is met for the first time."""
    return np.sort(np.unique(hashes, return_index=True)[1])


def _anchor_counts(rows: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, group in chunks(batch.column(0).to_pylist()):
                words = hash_words(group)
                found = [np.zeros(0, np.uint64)]
                for i in range(len(group)):
                    place, hashes = anchors(words.of(i), window)
                    found.append(hashes[np.diff(place, prepend=-1) != 0])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["anchor"])

    return rows.select("text").mapInArrow(run, "anchor long").groupBy("anchor").count().where("count > 1").select("anchor")


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a window found earlier in the corpus.

    Windows are judged on the texts as given. Returns ``key``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the words left, joined by single spaces).
    Words are runs of characters other than ASCII white space and stay as they
    are. A null text counts as empty; a text shorter than a window keeps all its
    words. Repeated rows with one key count as one document and give one result
    each. Windows compare by 64-bit hashes.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sent = documents.sparkSession.sparkContext.broadcast(hash_bits(reliable_checkpoint(_anchor_counts(rows, window))))
    kind = rows.schema["key"].dataType.simpleString()

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = sent.value
        for batch in batches:
            for at, group in chunks(batch.column(1).to_pylist()):
                words = hash_words(group)
                owner, starts, hashes = [], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for i in range(len(group)):
                    values = words.of(i)
                    passed = np.flatnonzero(may_hold(packed, anchors(values, window)[1]))
                    if len(passed):
                        whole = window_hashes(values, window)[passed]
                        first = _first_here(whole)
                        owner += [at + i] * len(first)
                        starts.append(passed[first])
                        hashes.append(whole[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(hashes).view(np.int64))],
                    names=["key", "start", "window"],
                )

    # Hashed once for each side of the join below: cheaper than keeping them on disk.
    found = rows.mapInArrow(candidates, f"key {kind}, start int, window long")
    owners = found.groupBy("window").agg(F.min("key").alias("owner"), F.max("key").alias("last")).where("owner < last").select("window", "owner")
    later = found.join(owners, "window").where("key > owner").groupBy("key").agg(F.collect_set("start").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch.column(2)
            for at, group in chunks(batch.column(1).to_pylist()):
                words = hash_words(group)
                n, removed, kept = [], [], []
                for i, data in enumerate(group):
                    values = words.of(i)
                    windows = window_hashes(values, window)
                    again = np.ones(len(windows), bool)
                    again[_first_here(windows)] = False
                    if marked[at + i].is_valid:
                        again[marked[at + i].values.to_numpy()] = True
                    edge = np.zeros(len(values) + 1, np.int64)
                    where = np.flatnonzero(again)
                    edge[where] += 1
                    edge[where + window] -= 1
                    stay = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                    span = slice(words.first[i], words.first[i + 1])
                    start, end = words.start[span][stay].tolist(), words.end[span][stay].tolist()
                    n.append(len(values))
                    removed.append(len(values) - len(stay))
                    kept.append(b" ".join([data[a:b] for a, b in zip(start, end, strict=True)]).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(group)), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=[key, "n_words", "n_removed", "kept_text"],
                )

    joined = rows.join(later.withColumnRenamed("key", "marked"), F.col("key").eqNullSafe(F.col("marked")), "left").select("key", "text", "starts")
    return joined.mapInArrow(cut, f"`{key}` {kind}, n_words long, n_removed long, kept_text string")
