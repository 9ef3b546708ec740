"""Likely duplicates among bug reports, by the words of their summaries.

New bugs are searched for among all others. Trackers use the same words over and over,
so a join on words would make a row of almost every pair. Instead, the new bugs are dealt
out to blocks and the known ones to slices. A block meets a slice in one group of bounded
size, and only the best candidates of each new bug leave it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapstar.config import UNKNOWN
from snapstar.plans.warehouse import Warehouse
from snapstar.session import reliable_checkpoint

#: About so many new and known bugs meet in one group.
BLOCK, SLICE = 2_000, 50_000


def summary_words(summary: str) -> Column:
    """Distinct lower-case runs of letters, combining marks and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(summary), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))


def _best_in_group(asked: pa.Table, known: pa.Table, most: int) -> pa.Table:
    """The ``most`` known bugs that share the largest part of their words with each asked one."""
    known = known.sort_by("bug_id")
    ids, lists = known["bug_id"].to_numpy(), known["words"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(codes, kind="stable")]
    holders_of = dict(zip(words.dictionary.to_pylist(), np.split(holders, np.cumsum(np.bincount(codes))[:-1]), strict=True)) if len(codes) else {}
    found = []
    for bug, own in zip(asked["bug_id"].to_pylist(), asked["words"].to_pylist(), strict=True):
        shared = [holders_of[w] for w in own if w in holders_of]
        if not shared:
            continue
        common = np.bincount(np.concatenate(shared), minlength=len(ids))
        similarity = common / (sizes + len(own) - common)
        least = np.partition(similarity, -most)[-most] if len(ids) > most else 0
        at = np.flatnonzero((similarity >= least) & (common > 0))
        at = at[np.argsort(-similarity[at], kind="stable")][:most]
        found += zip([bug] * len(at), ids[at].tolist(), similarity[at].tolist(), strict=True)
    columns = zip(*found, strict=True) if found else ([], [], [])
    types = {"bug_id": pa.int64(), "candidate_id": pa.int64(), "similarity": pa.float64()}
    return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(types.items(), columns, strict=True)})


def most_similar(asked: DataFrame, known: DataFrame, most: int = 3, block: int = BLOCK, part: int = SLICE) -> DataFrame:
    """The ``most`` rows of ``known`` most like each row of ``asked``, with their rank and similarity.

    Both tables have ``bug_id`` (unique) and ``words`` (distinct). Similarity is the number
    of common words over that of all words of the two. Ties go to the smaller id, and bugs
    without a common word are no candidates.
    """
    blocks, parts = (max(1, math.ceil(rows.count() / size)) for rows, size in ((asked, block), (known, part)))
    dealt = lambda n: F.pmod(F.xxhash64("bug_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("bug_id", "words", dealt(blocks).alias("block"), every(parts).alias("part"))
    right = known.select("bug_id", "words", every(blocks).alias("block"), dealt(parts).alias("part"))
    pairs = left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
    found = pairs.applyInArrow(lambda a, b: _best_in_group(a, b, most), "bug_id long, candidate_id long, similarity double")
    best_first = Window.partitionBy("bug_id").orderBy(F.desc("similarity"), "candidate_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def duplicate_candidates(wh: Warehouse, most: int = 3) -> DataFrame:
    """For each bug new on the latest snapshot day, the known bugs worded most like it.

    Summaries that are unknown or hold no words take no part.
    """
    latest = wh.fact.agg(F.max("valid_from_id")).first()[0]
    state = F.max_by(F.struct("summary", "resolution_id"), "valid_from_id").alias("state")
    bugs = wh.fact.groupBy("bug_id").agg((F.min("valid_from_id") == F.lit(latest)).alias("new"), state)
    bugs = bugs.select("bug_id", "new", "state.*").withColumn("words", summary_words("summary"))
    bugs = reliable_checkpoint(bugs.where((F.col("summary") != UNKNOWN) & (F.size("words") > 0)))
    best = most_similar(bugs.where("new"), bugs.where("not new"), most)
    shown = bugs.select(F.col("bug_id").alias("candidate_id"), F.col("summary").alias("candidate_summary"), "resolution_id")
    names = wh.lookup("status", "resolution", with_key=False).withColumnRenamed("resolution_name", "candidate_resolution")
    return best.join(shown, "candidate_id").join(names, "resolution_id").select("bug_id", "rank", "candidate_id", "similarity", "candidate_summary", "candidate_resolution")
