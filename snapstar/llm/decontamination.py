"""Benchmark passages in training documents, found by greedy string tiling.

Runs of a few words that a document shares with a benchmark item are seeds.
Seeds on one diagonal join to matches, and the longest match is marked again and
again, each time cutting the others back to unmarked words. The marked share of
the item is its coverage, so a passage counts although its parts are reordered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.llm.words import chunks, hash_words, window_hashes

SEED_WORDS = 5
COVERAGE = 0.6
#: Benchmark words sent to the tasks at once (8 bytes each); more take further passes.
BLOCK_WORDS = 4_000_000
FILTER_BITS = 20


def tile(item_at: np.ndarray, text_at: np.ndarray, size: int, shortest: int) -> list[tuple[int, int, int]]:
    """(item position, text position, words) of the tiles that the seeds allow, longest first.

    Each pair of positions marks ``size`` equal words. Ties go to the first
    position in the item and then in the text.
    """
    order = np.lexsort((item_at, text_at - item_at))
    i, j = item_at[order], text_at[order]
    starts = np.flatnonzero(np.diff(i, prepend=-2) - 1 | np.diff(j - i, prepend=np.iinfo(np.int64).min // 2))
    lengths = np.diff(np.append(starts, len(i))) + size - 1
    heap = [(-n, a, b) for n, a, b in zip(lengths.tolist(), i[starts].tolist(), j[starts].tolist(), strict=True)]
    heapq.heapify(heap)
    in_item, in_text, tiles = set(), set(), []
    while heap:
        n, a, b = heapq.heappop(heap)
        free = [a + k not in in_item and b + k not in in_text for k in range(-n)]
        if all(free):
            tiles.append((a, b, -n))
            in_item.update(range(a, a - n))
            in_text.update(range(b, b - n))
            continue
        start = None
        for k, open_here in enumerate([*free, False]):
            if open_here and start is None:
                start = k
            elif not open_here and start is not None:
                if k - start >= shortest:
                    heapq.heappush(heap, (start - k, a + start, b + start))
                start = None
    return tiles


class Items:
    """The seeds of one block of benchmark items, ready for look-up."""

    def __init__(self, texts: list[bytes], seed: int):
        words = hash_words(texts, lower=True)
        self.lengths = np.diff(words.first)
        self.sizes = sorted({min(seed, n) for n in self.lengths.tolist() if n})
        self.seeds = {}
        for size in self.sizes:
            own = [i for i, n in enumerate(self.lengths.tolist()) if min(seed, n) == size]
            found = [window_hashes(words.of(i), size) for i in own]
            hashes = np.concatenate(found)
            order = np.argsort(hashes, kind="stable")
            passes = np.zeros(1 << FILTER_BITS, bool)
            passes[hashes >> np.uint64(64 - FILTER_BITS)] = True
            item = np.repeat(own, [len(f) for f in found])[order]
            place = np.concatenate([np.arange(len(f)) for f in found])[order]
            self.seeds[size] = hashes[order], item, place, passes

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """(item, its length, tiles) for every item that shares a seed with the text."""
        for size, (hashes, item, place, passes) in self.seeds.items():
            own = window_hashes(words, size)
            at = np.flatnonzero(passes[own >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            counts = high - low
            if not counts.any():
                continue
            text_at = np.repeat(at, counts)
            hit = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(text_at))
            for i in np.unique(item[hit]).tolist():
                mine = item[hit] == i
                yield i, int(self.lengths[i]), tile(place[hit[mine]], text_at[mine], size, size)


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    seed_words: int = SEED_WORDS,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``key``, ``item``, ``coverage`` (the share of the item's words that
    tiles cover, at least the limit) and ``tiles`` (first word in the document
    and number of words, longest first). A-Z count as a-z. An item shorter than a
    seed must occur whole; null and empty texts match nothing. Repeated rows on
    either side give repeated pairs.

    The benchmark is a stated query set. It goes to the tasks in blocks of at
    most BLOCK_WORDS words (or one item), and every block meets all documents.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    items = benchmark.select(F.col(item).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    total = items.select(F.sum(F.size(F.split("text", r"[\x20\x09-\x0D]+")))).first()[0] or 0
    blocks = 1 + total // BLOCK_WORDS
    kinds = rows.schema["key"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    tiles = "array<struct<start:int,words:int>>"
    found = spark.createDataFrame([], f"`{key}` {kinds[0]}, `{item}` {kinds[1]}, coverage double, tiles {tiles}")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast((part.column(0), Items([t.encode() for t in part.column(1).to_pylist()], seed_words)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, known = sent.value
            for batch in batches:
                owner, items, shares, places = [], [], [], []
                for at, group in chunks(batch.column(1).to_pylist()):
                    words = hash_words(group, lower=True)
                    for i in range(len(group)):
                        for number, length, marked in known.matches(words.of(i)):
                            share = sum(n for _, _, n in marked) / length
                            if share >= coverage:
                                owner.append(at + i)
                                items.append(number)
                                shares.append(share)
                                places.append([{"start": b, "words": n} for _, b, n in marked])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owner, pa.int64())),
                        pa.array(names.take(pa.array(items, pa.int64())).to_pylist(), names.type),
                        pa.array(shares, pa.float64()),
                        pa.array(places, pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())]))),
                    ],
                    names=[key, item, "coverage", "tiles"],
                )

        found = found.union(rows.mapInArrow(search, found.schema))
    return found
