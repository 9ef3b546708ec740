"""What each document filter removes, depending on the filters before it.

Five filters are judged on every text once. The documents that fail the same
combination of them behave alike under every order of the filters, so all 120
orders are worked out from one small table of combinations per part.

The filters, by letter:

- A: fewer than 200 words
- B: different words are under half of all words
- C: capitals A-Z are over 2 % of the characters
- D: holds one of the characters ``#$%&*|``
- E: the text equals that of a document with a smaller key
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapstar.llm.words import slices
from snapstar.session import reliable_checkpoint

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 2
COPIES_TOGETHER = 256
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
BIT = {letter: 1 << i for i, letter in enumerate(FILTERS)}
ORDERS = list(map("".join, permutations(FILTERS)))
#: For every order and step: the bit of the step's filter, and the bits of the filters before it.
STEPS = [{"filter_order": order, "step": i + 1, "own": BIT[order[i]], "before": sum(BIT[f] for f in order[:i])} for order in ORDERS for i in range(len(order))]


def text_failures(text: bytes, characters: int) -> int:
    """Bits of the filters A to D that a UTF-8 text fails."""
    n, distinct = 0, set()
    for _, part in slices(text):
        words = part.split()
        n += len(words)
        distinct.update(words)
    return (
        BIT["A"] * (n < LEAST_WORDS)
        + BIT["B"] * (100 * len(distinct) < LEAST_DISTINCT_PERCENT * n)
        + BIT["C"] * (100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * characters)
        + BIT["D"] * (len(text.translate(None, SIGNS)) < len(text))
    )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        fails = [text_failures(t.as_buffer().to_pybytes(), n) for t, n in zip(texts, pc.utf8_length(texts).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*map(batch.column, ("key", "part", "hash")), pa.array(fails, pa.int32())], names=["key", "part", "hash", "fails"])


def repeated_texts(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of (key, part, hash, text) whose text some smaller key has too.

    Only texts whose hash occurs under several keys are read again. Each of them
    meets the smallest key of its text. A text with many copies is dealt out in shares
    of about COPIES_TOGETHER rows, each with that key.
    """
    shares = F.ceil(F.count("*") / COPIES_TOGETHER).cast("int").alias("shares")
    shared = judged.groupBy("hash").agg(F.min("key").alias("low"), F.max("key").alias("high"), shares).where("low < high").select("hash", "shares")
    again = rows.join(shared, "hash")
    first = again.groupBy(F.col("hash").alias("same_hash"), F.col("text").alias("same_text"), "shares").agg(F.min("key").alias("smaller"))
    first = first.withColumn("same_share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    dealt = again.withColumn("share", F.pmod(F.xxhash64("key"), F.col("shares")).cast("int"))
    same = (F.col("hash") == F.col("same_hash")) & (F.col("share") == F.col("same_share")) & (F.col("text") == F.col("same_text"))
    return dealt.join(first, same & (F.col("smaller") < F.col("key")), "left_semi")


def failure_combinations(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(part, fails, documents, good, toxic): documents by part and the filters that they fail."""
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    judged = reliable_checkpoint(rows.mapInArrow(_judge, f"key {rows.schema['key'].dataType.simpleString()}, part string, hash long, fails int"))
    copies = repeated_texts(rows, judged).select("key", "part", "hash", F.lit(BIT["E"]).alias("fails"), F.lit(0).alias("n"))
    marked = judged.withColumn("n", F.lit(1)).union(copies).groupBy("key", "part", "hash").agg(F.bit_or("fails").alias("fails"), F.sum("n").alias("n"))
    known = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    of = lambda name: F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name)
    return marked.join(known, "key", "left").groupBy("part", "fails").agg(F.sum("n").alias("documents"), of("good"), of("toxic"))


def filter_audit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Effect of every filter at every step of every order, for each part.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and counts of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter,
    but an earlier one took them), ``unique_fails`` (they fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed, with that label), and ``shapley``, what
    the filter removes in all orders together. Words are runs of characters other
    than ASCII white space. A null text counts as empty, a null part as ''. Every row
    counts, repeated ones too; rows with one key aren't copies of each other, and a
    null key is smaller than none. Of several labels for a key, the highest counts.
    """
    combined = failure_combinations(documents, labels, key, text, part)
    parts = combined.groupBy("part").agg(F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("found"))
    steps = F.from_json(F.lit(json.dumps(STEPS)), "array<struct<filter_order string, step int, own int, before int>>")
    rows = parts.select("part", "found", F.inline(steps))
    own, before = F.col("own"), F.col("before")

    def total(test, count=lambda c: c["documents"]) -> Column:
        return F.aggregate(F.filter("found", test), F.lit(0).cast("long"), lambda s, c: s + count(c))

    fails = lambda c: c["fails"].bitwiseAND(own) != 0
    reached = lambda c: c["fails"].bitwiseAND(before) == 0
    removed = lambda c: fails(c) & reached(c)
    # In all orders together, each filter that a document fails comes first equally often.
    shared = lambda c: (c["documents"] * len(ORDERS) / F.bit_count(c["fails"])).cast("long")
    return rows.select(
        "part",
        "filter_order",
        "step",
        total(lambda c: c["fails"].bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda c: fails(c) & ~reached(c)).alias("redundant"),
        total(lambda c: c["fails"] == own).alias("unique_fails"),
        total(removed, lambda c: c["good"]).alias("good_lost"),
        total(removed, lambda c: c["toxic"]).alias("toxic_lost"),
        total(fails, shared).alias("shapley"),
    )
