"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

One pass hashes each document's word shingles once and takes the smallest hash
of every bin as its signature. An empty bin borrows from a bin that is chosen by
a fixed random order of its own (optimal densification). Bands of the signature
form buckets.

The members of a bucket are compared with one centre, on their full shingle sets, and
linked documents become one component. The centre then leaves the bucket. Most buckets
are one component by now. Those that aren't may hold a large family of texts that differ
a little too much, which would take a comparison for each pair. Two facts settle them:

- Documents that share a shingle of which there are few copies are compared directly.
- Any other pair shares frequent shingles only. So the smaller one of a linked pair has
  few rare shingles, and a bucket without such documents has no more links.

Further centres, those with the most links so far first, are drawn from all components of
the bucket but its largest one, until the rest of the bucket is one component or can't be
linked. Two documents meet in only one of the buckets that they share. So no pair is left
out unless its documents are linked already or can't be linked, and the members of a large
component don't meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.llm.words import chunks, hash_words, mix, window_hashes
from snapstar.session import reliable_checkpoint

BINS, BAND = 128, 4
#: A shingle in at most so many of the sets that are left is rare.
RARE = 8
#: Each round draws so many times as many centres as the one before, so rounds are few.
MORE_CENTRES = 4
_ORDERS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_SALT = np.arange(1, BINS // BAND + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; fewer words make one shingle."""
    if 0 < len(words) < size:
        return window_hashes(words, len(words), 0xC2B2AE3D27D4EB4F)
    return np.unique(window_hashes(words, size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, with empty bins filled from others."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.searchsorted(bins, np.arange(BINS))
    full = first < np.searchsorted(bins, np.arange(BINS), side="right")
    source = np.where(full, np.arange(BINS), _ORDERS[np.arange(BINS), full[_ORDERS].argmax(axis=1)])
    return shingles[first[source]]


def band_keys(signed: np.ndarray) -> np.ndarray:
    keys = np.zeros(BINS // BAND, np.uint64)
    for column in signed.reshape(-1, BAND).T:
        keys = mix(keys + column)
    return mix(keys + _SALT)


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)))


def _signed(rows: DataFrame, size: int) -> DataFrame:
    """Set size, set fingerprint and band keys of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, group in chunks(batch.column(1).to_pylist()):
                words = hash_words(group, lower=True)
                sets = [shingle_set(words.of(i), size) for i in range(len(group))]
                sums = [(int(s.sum(dtype=np.uint64)), int(mix(s ^ np.uint64(99)).sum(dtype=np.uint64))) for s in sets]
                prints = np.array(sums, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(group)), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), _lists([band_keys(signature(s)) if len(s) else s for s in sets])],
                    names=["key", "n", "print1", "print2", "bands"],
                )

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n long, print1 long, print2 long, bands array<long>")


def _sets(rows: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, group in chunks(batch.column(1).to_pylist()):
                words = hash_words(group, lower=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), _lists([shingle_set(words.of(i), size) for i in range(len(group))])], names=["key", "shingles"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, shingles array<long>")


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches.

    ``links`` has columns ``a`` and ``b``. Each round ties an id and all its
    neighbours to the smallest of them, so chains shorten quickly. Once every id
    has one tie only, neighbours agree on the smallest, and so do all they reach.
    """
    edges = links.select("a", "b")
    ids = edges.select(F.explode(F.array("a", "b"))).distinct().count()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        tied = both.join(least, "a")
        edges = reliable_checkpoint(tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))).distinct())
        if edges.count() == ids:
            return edges.toDF("id", "component")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """(id, shingle) of the shingles that at most RARE of the sets have."""
    held = sets.select(F.col("key").alias("id"), F.explode("shingles").alias("shingle"))
    return held.join(held.groupBy("shingle").count().where(F.col("count") <= RARE).select("shingle"), "shingle").select("id", "shingle")


def rare_pairs(rare: DataFrame) -> DataFrame:
    """(a, b, common): pairs that share rare shingles, and how many; at most RARE - 1 pairs for each of a set's shingles."""
    left, right = rare.select(F.col("id").alias("a"), "shingle"), rare.select(F.col("id").alias("b"), "shingle")
    return left.join(right, "shingle").where("a < b").groupBy("a", "b").agg(F.count("*").alias("common"))


def meetings(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Members of buckets with the centres there of other components.

    ``bands`` lists the buckets of each document, and two documents meet in the first that
    both are in. So a pair is one row for each of its ends that is a centre.
    """
    first = F.array_min(F.array_intersect("bands", "centre_bands"))
    return members.join(centres, "band").where(F.col("component") != F.col("centre_component")).where(F.col("band") == first)


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` % of their word shingles.

    Returns for each row ``key``, ``n_shingles`` (size of its set of distinct
    shingles), ``component_id`` (the smallest key it reaches over links, itself
    included) and ``kept`` (whether that is its own). A-Z count as a-z, and words
    end only at ASCII white space. A text with fewer words than a shingle is one
    shingle; one without words, or null, links with nothing. Documents with equal
    sets are one class and are compared once. Rows with the same key get the same
    component, and all of them are kept if it is their own.

    A pair at the threshold shares some band with a probability of over 0.9999
    if it has shingles in most bins.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = reliable_checkpoint(_signed(rows, shingle_words))
    prints = ["n", "print1", "print2"]
    classes = reliable_checkpoint(signed.where("n > 0").groupBy(*prints).agg(F.min("key").alias("class"), F.first("bands").alias("bands")))
    banded = classes.select(F.col("class").alias("id"), "n", F.explode(F.array_distinct("bands")).alias("band"))
    shared = banded.groupBy("band").count().where("count > 1").select("band")
    members = reliable_checkpoint(banded.join(shared, "band"))
    sets = reliable_checkpoint(_sets(rows.join(members.select(F.col("id").alias("key")).distinct(), "key", "left_semi"), shingle_words).dropDuplicates(["key"]))

    kind = classes.schema["class"].dataType.simpleString()
    nothing = documents.sparkSession.createDataFrame([], f"a {kind}, b {kind}")
    tested, reached = nothing, nothing.toDF("id", "component")
    # A linked pair has at least percent / (100 + percent) of its summed sizes in common.
    may_link = lambda common, both: (100 + percent) * common >= percent * both
    central = may_link(F.col("shared"), 2 * F.col("n"))

    def compared(pairs: DataFrame) -> DataFrame:
        """Test pairs (a, b, their components, both sizes added) on their whole sets."""
        common = F.size(F.array_intersect("left", "right"))
        return reliable_checkpoint(
            pairs.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("left")), "a")
            .select("a", "b", "a_component", "b_component", may_link(common, F.col("both")).alias("linked"))
        )

    def open_buckets(members: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge the components of linked pairs; buckets with several components and a possible link stay, with their largest component."""
        known = reached
        if not new.isEmpty():
            # Links join whole components, so later rounds have few of them to merge.
            merged = components(new.select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))).toDF("component", "merged")
            into = F.coalesce("merged", "component")
            known = reliable_checkpoint(known.join(merged, "component", "left").select("id", into.alias("component")).union(merged.toDF("id", "component")).distinct())
            more = new.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("more"))
            members = members.join(merged, "component", "left").join(more, "id", "left")
            members = members.withColumns({"component": into, "links": F.col("links") + F.coalesce("more", F.lit(0))}).drop("merged", "more")
        members = reliable_checkpoint(members.drop("largest"))
        # A member that is too large or has too little in common for any other one leaves.
        reach = (100 + percent) * F.col("shared") - percent * F.col("n")
        limits = members.groupBy("band").agg(F.min("n").alias("least"), F.max(reach).alias("most"))
        members = members.join(limits, "band").where((reach >= percent * F.col("least")) & (F.col("most") >= percent * F.col("n"))).drop("least", "most")
        parts = members.groupBy("band", "component").agg(F.count("*").alias("size"), F.max(central).alias("any"))
        parted = parts.groupBy("band").agg(F.count("*").alias("parts"), F.max("any").alias("any"), F.max_by("component", F.struct("size", "component")).alias("largest"))
        return reliable_checkpoint(members.join(parted.where("parts > 1 and any").select("band", "largest"), "band")), known

    members = members.select("band", "id", "n", F.col("n").alias("shared"), F.col("id").alias("component"), F.lit(0).cast("long").alias("links"), F.array("band").alias("bands"))
    drawn = 1
    while not members.isEmpty():
        # One centre for all at first; then each bucket draws some of its own among members with about as many links.
        order = F.struct((-F.floor(F.log2(F.col("links") + 1))).alias("links"), F.when(F.col("links") > 0, F.xxhash64("id", "band")).alias("draw"), "id")
        centres = (
            members.where(central if drawn == 1 else F.col("component") != F.col("largest"))
            .groupBy("band", F.pmod(F.xxhash64("id"), F.lit(drawn)))
            .agg(F.min(F.struct(order.alias("order"), "component", "n", "shared", "bands")).alias("centre"))
            .select("band", F.col("centre.order.id").alias("centre"), *(F.col(f"centre.{c}").alias(f"centre_{c}") for c in ("component", "n", "shared", "bands")))
        )
        ends = F.struct(F.col("centre").alias("id"), F.col("centre_component").alias("component")), F.struct("id", "component")
        both = F.col("n") + F.col("centre_n")
        pairs = (
            meetings(members, centres)
            .where(may_link(F.least("shared", "centre_shared"), both))
            .select(F.least(*ends).alias("low"), F.greatest(*ends).alias("high"), both.alias("both"))
            .select(F.col("low.id").alias("a"), F.col("high.id").alias("b"), F.col("low.component").alias("a_component"), F.col("high.component").alias("b_component"), "both")
            .distinct()
            .join(tested, ["a", "b"], "left_anti")
        )
        found = compared(pairs)
        tested = tested.union(found.select("a", "b"))
        # A centre has met all members of its bucket, whether or not a pair was left to compare.
        rest = members.join(centres.select("band", F.col("centre").alias("id")), ["band", "id"], "left_anti")
        members, reached = open_buckets(rest, found.where("linked"))
        if drawn == 1 and not members.isEmpty():
            left = reliable_checkpoint(members.select("id", "n", "component").distinct())
            rare = reliable_checkpoint(rare_shingles(sets.join(left.select(F.col("id").alias("key")), "key", "left_semi")))
            kept = left.join(rare.groupBy("id").agg(F.count("*").alias("rare")), "id", "left").withColumn("shared", F.col("n") - F.coalesce("rare", F.lit(0))).drop("rare")
            of = lambda end: kept.select(*(F.col(c).alias(end if c == "id" else f"{end}_{c}") for c in kept.columns))
            pairs = rare_pairs(rare).join(of("a"), "a").join(of("b"), "b").where("a_component != b_component").withColumn("both", F.col("a_n") + F.col("b_n"))
            found = compared(pairs.where(may_link(F.col("common") + F.least("a_shared", "b_shared"), F.col("both"))))
            # From now on, two members meet in the first of the open buckets that both are in.
            within = members.groupBy("id").agg(F.collect_list("band").alias("bands"))
            members = members.drop("shared", "bands").join(kept.select("id", "shared"), "id").join(within, "id").select(members.columns)
            members, reached = open_buckets(members, found.where("linked"))
        drawn *= MORE_CENTRES

    found = classes.select(*prints, "class").join(reached.withColumnRenamed("id", "class"), "class", "left")
    found = found.select(*prints, F.coalesce("component", "class").alias("component"))
    own = F.coalesce("component", "key")
    return signed.join(found, prints, "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"), (F.col("key") == own).alias("kept"))
