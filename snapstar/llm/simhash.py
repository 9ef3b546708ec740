"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

A document's fingerprint has a bit set where over half of its word shingles' hashes
have it. Documents whose fingerprints differ in a few bits belong together.

The fingerprints form a trie, one level for each bit. The join walks pairs of its
nodes from the top, adds up the bits in which their paths differ, and leaves a pair
as soon as they are too many. To share the work out, the trie is built five times,
each time starting at another fifth of the bits. If two fingerprints differ in at
most four bits, then one of the five starts has at most ``l * 4 / 5`` of them in its
first ``l`` fifths, for every ``l`` (some rotation of numbers with a small sum keeps
all its partial sums small). So the first fifth is equal there and can deal the
fingerprints out to tasks, and the budget for differing bits grows with the depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.llm.near_duplicates import components
from snapstar.llm.words import SPACE, chunks
from snapstar.session import reliable_checkpoint

SEED = 42
SHINGLE_WORDS = 4
MOST_DIFFERING = 4
FIFTHS = MOST_DIFFERING + 1
#: Depth at which each fifth ends, whichever of them comes first.
ENDS = [64 * (i + 1) // FIFTHS for i in range(FIFTHS)]
DEALT_BITS = ENDS[0]
#: A start of the bits that more fingerprints share is split into pairs of parts of about this size.
MOST_TOGETHER = 1 << 17
#: Pairs of nodes that are opened at once.
MOST_PAIRS = 1 << 18
_LANES = np.uint64(0x0101010101010101)
_AT_ONCE = 1 << 16


def _majority(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` owners (in order), the bits that over half of its hashes have."""
    first = np.searchsorted(owner, np.arange(n + 1))
    place = np.arange(len(hashes)) - first[owner]
    # Bits are added up in bytes, eight at a time, so no more than 255 hashes at once.
    starts = np.flatnonzero(place % 255 == 0)
    counts = np.zeros((n, 64), np.int64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts) if len(starts) else hashes[:0]
        np.add.at(counts[:, shift::8], owner[starts], lanes.astype("<u8").view(np.uint8).reshape(-1, 8))
    most = 2 * counts > np.diff(first)[:, None]
    return (most.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def fingerprints_of(texts: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of UTF-8 texts; A-Z count as a-z, and a text without words gives 0."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    space = SPACE[data]
    last = np.flatnonzero(~space[:-1] & space[1:]) + 1  # the white space right after each word
    kept = ~space
    kept[last] = True
    line = data[kept]
    line[space[kept]] = 0x20
    line = line.tobytes().lower()
    end = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    start = np.concatenate([[0], end + 1])[: len(end)]
    word = np.searchsorted(last, offsets, side="right")
    shingles = np.where(np.diff(word) > 0, np.maximum(np.diff(word) - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    head = word[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    tail = np.minimum(head + size, word[owner + 1]) - 1
    hashes = np.empty(len(owner), np.uint64)
    for at in range(0, len(owner), _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        spans = map(slice, start[head[part]].tolist(), end[tail[part]].tolist())
        hashes[part] = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(SEED)), np.uint64)
    return _majority(hashes, owner, len(texts))


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of every row; a null text counts as empty."""
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, group in chunks(batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), pa.array(fingerprints_of(group).view(np.int64))], names=["key", "fingerprint"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def _united(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers after joining the groups of each a and b; a group has its first member's number."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        np.minimum.at(group, high, low)
        while (group != (up := group[group])).any():
            group = up
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
    return group


def trie_groups(values: np.ndarray, tries: np.ndarray) -> np.ndarray:
    """Join tries with themselves: for each value, the first one that it reaches in its trie.

    ``values`` are sorted and distinct within each trie and share its first DEALT_BITS
    bits; ``tries`` has the place of each trie's first value. A node is a range of
    values. The walk is repeated for one to MOST_DIFFERING bits, and leaves out nodes
    whose values have all met already, so that many close values don't meet in pairs.
    """
    n = len(values)
    group = np.arange(n)
    ones: dict[int, np.ndarray] = {}
    ends = np.append(tries[1:], n)
    for most in range(1, MOST_DIFFERING + 1):
        todo = [(DEALT_BITS, np.array([tries, ends, tries, ends, np.zeros(len(tries), int)]))]
        changes = np.cumsum(np.diff(group, prepend=-1) != 0)
        while todo:
            depth, pairs = todo.pop()
            a, a_end, b, b_end, _ = pairs
            met = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (group[a] == group[b])
            pairs = pairs[:, ~met]
            a, a_end, b, b_end, _ = pairs
            single = (a_end - a == 1) & (b_end - b == 1)
            x, y = a[single], b[single]
            near = np.bitwise_count(values[x] ^ values[y]) <= most
            if near.any():
                group = _united(group, x[near], y[near])
                changes = np.cumsum(np.diff(group, prepend=-1) != 0)
            pairs = pairs[:, ~single]
            if pairs.shape[1] > MOST_PAIRS:
                todo += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
                continue
            if not pairs.shape[1]:
                continue
            if depth not in ones:
                ones[depth] = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1))]).astype(np.int32)
            count = ones[depth]
            a, a_end, b, b_end, differing = pairs
            a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
            cross = a != b
            children = np.concatenate(
                [
                    [a, a_mid, b, b_mid, differing],
                    [a_mid, a_end, b_mid, b_end, differing],
                    [a, a_mid, b_mid, b_end, differing + 1],
                    np.array([a_mid, a_end, b, b_mid, differing + 1])[:, cross],
                ],
                axis=1,
            )
            budget = (1 + int(np.searchsorted(ENDS, depth + 1))) * most // FIFTHS
            full = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
            todo.append((depth + 1, children[:, full]))
    return group


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join whole tries of a sorted partition, many at once, and tie every value to the first it reaches."""

    def joined(table: pa.Table, tries: np.ndarray) -> pa.RecordBatch:
        group = trie_groups(table["value"].to_numpy().view(np.uint64), tries)
        tied = np.flatnonzero(group != np.arange(len(group)))
        ids = table["id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(group[tied])), ids.take(pa.array(tied))], names=["a", "b"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        tries = _starts(held)
        if len(held) > MOST_TOGETHER and len(tries) > 1:
            yield joined(held.slice(0, tries[-1]), tries[:-1])
            held = held.slice(tries[-1])
    if held is not None and len(held):
        yield joined(held, _starts(held))


def _starts(table: pa.Table) -> np.ndarray:
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in ("turn", "start", "low", "high"):
        new[1:] |= np.diff(table[name].to_numpy()) != 0
    return np.flatnonzero(new)


def fingerprint_links(classes: DataFrame) -> DataFrame:
    """(a, b): links that connect all (id, fingerprint) rows within MOST_DIFFERING bits of each other.

    The fingerprints are distinct. A link ties a row to the first one that it reaches,
    so their number grows with the rows and not with the pairs.
    """
    value = F.col("fingerprint")
    turned = [value if at == 0 else F.shiftleft(value, at).bitwiseOR(F.shiftrightunsigned(value, 64 - at)) for at in [0, *ENDS[:-1]]]
    copies = classes.select("id", F.posexplode(F.array(*turned)).alias("turn", "value")).withColumn("start", F.shiftrightunsigned("value", 64 - DEALT_BITS).cast("int"))
    # One row for each turn and start, at most FIFTHS * 2**DEALT_BITS.
    parts = copies.groupBy("turn", "start").agg(F.ceil(F.count("*") / MOST_TOGETHER).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    dealt = copies.join(F.broadcast(parts), ["turn", "start"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    trie = ["turn", "start", "low", "high"]
    dealt = dealt.select("id", "value", "turn", "start", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    # Order by the unsigned value: flipping the sign bit makes Spark's order of longs agree with it.
    dealt = dealt.repartition(*trie).sortWithinPartitions(*trie, F.col("value").bitwiseXOR(F.lit(-(2**63))))
    kind = classes.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(_links, f"a {kind}, b {kind}")


def similar_fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most MOST_DIFFERING bits.

    Returns for each row ``key``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest key that it reaches over links, itself included. A text with fewer
    words than a shingle is one shingle. Null and empty texts have the fingerprint
    zero and are linked like any other. Repeated rows each give a row; a row without a
    key gets the component of its fingerprint.
    """
    printed = reliable_checkpoint(fingerprints(documents, key, text))
    classes = reliable_checkpoint(printed.groupBy("fingerprint").agg(F.min("key").alias("id")))
    links = reliable_checkpoint(fingerprint_links(classes.where("id is not null")).distinct())
    reached = classes.join(components(links), "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return printed.join(reached, "fingerprint").select(F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
