"""Phrases whose words belong together, counted in stripes.

A stripe belongs to a phrase, its prefix, and counts the words that follow it. Tasks
build stripes from their texts, and stripes of one prefix are merged by adding up
their counts. A merged stripe gives all at once: the counts of the phrases one word
longer, the count of the prefix as their sum, and as their maximum the longer phrase
that may make the prefix redundant.

Only phrases that occur often enough matter, and all parts of such a phrase occur as
often. So prefixes grow by one word a pass, and a pass leaves out phrases of which a
part was rare in the pass before. Rare followers share one count of the stripe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapstar.llm.membership import hash_bits, may_hold
from snapstar.llm.words import SPACE, chunks, hash_words, mix, window_hashes
from snapstar.session import reliable_checkpoint

LONGEST = 4
LEAST_COUNT = 30
REDUNDANT_PERCENT = 80
SCALE = 2_000_000
#: Words whose stripes a task builds together.
TOGETHER = 1 << 21
#: A prefix with a larger share of all words is hot: its stripe is kept in HOT_PARTS parts, by the next word.
HOT_SHARE, HOT_PARTS = 1000, 64
#: Stands for all followers that are rare, and for the end of a piece.
OTHER = 0

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS = SPACE | _BREAKS


def _salts(langs: pa.Array) -> np.ndarray:
    """A number for the language of each row."""
    coded = langs.dictionary_encode()
    return np.array([xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]


def _codes(phrases: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hashes of phrases, one in each row, in their language."""
    return mix(window_hashes(phrases.ravel(), phrases.shape[1])[:: phrases.shape[1]] + salts)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def word_counts(rows: DataFrame) -> DataFrame:
    """(lang, word, n) of all words, from (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = _salts(batch.column(0))
            for at, group in chunks(batch.column(1).to_pylist()):
                words = hash_words(group, lower=True, ends=_ENDS)
                owner = np.repeat(np.arange(len(group)), np.diff(words.first))
                _, place, n = np.unique(words.hashes + salts[at + owner], return_index=True, return_counts=True)
                spans = zip(owner[place].tolist(), words.start[place].tolist(), words.end[place].tolist(), strict=True)
                names = pa.array([group[i][a:b].lower() for i, a, b in spans], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at + owner[place])), names, pa.array(n)], names=["lang", "word", "n"])

    return rows.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _word_hashes(words: DataFrame) -> DataFrame:
    """Add the hash of each word, and its code as a phrase of one word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_words([w.encode() for w in batch.column("word").to_pylist()])
            codes = _codes(hashes.hashes[:, None], _salts(batch.column("lang")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes.hashes.view(np.int64)), pa.array(codes.view(np.int64))], names=[*batch.schema.names, "hash", "code"])

    return words.mapInArrow(run, "lang string, word string, n long, hash long, code long")


class _Text:
    """Words of many texts in a row; words with one ``piece`` number have no sign between them."""

    def __init__(self) -> None:
        self.parts: list[tuple] = []
        self.size = self.pieces = 0

    def add(self, group: list[bytes], langs: pa.Array, salts: np.ndarray) -> None:
        line = b"\n".join(group)
        words = hash_words([line], lower=True, ends=_ENDS)
        breaks = np.flatnonzero(_BREAKS[np.frombuffer(line, np.uint8)])
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in group]), words.start, side="right")
        self.parts.append((words.hashes, np.searchsorted(breaks, words.start) + self.pieces, salts[owner], langs.take(pa.array(owner)).dictionary_encode()))
        self.size += len(words.hashes)
        self.pieces += len(breaks) + 1

    def stripes(self, length: int, frequent: np.ndarray, hot: np.ndarray) -> pa.RecordBatch:
        """Stripes of all frequent prefixes of ``length`` words."""
        words, pieces, salts = (np.concatenate(x) for x in list(zip(*self.parts, strict=True))[:3])
        langs = pa.chunked_array([p[3] for p in self.parts]).unify_dictionaries()
        n = max(len(words) - length + 1, 0)
        codes = mix(window_hashes(words, length) + salts[:n])
        often = may_hold(frequent, codes) & (pieces[:n] == pieces[length - 1 :][:n])
        at = np.flatnonzero(often)
        # The longer phrase is worth counting if its last words are frequent too.
        longer = np.append(often[1:] & (pieces[1:n] == pieces[: max(n - 1, 0)]), False)[at]
        following = np.where(longer, words[np.minimum(at + length, len(words) - 1)], np.uint64(OTHER))
        part = np.where(np.isin(codes[at], hot), following % np.uint64(HOT_PARTS), np.uint64(0))
        code = mix(codes[at] + part)
        # Sorted by prefix, then by follower. Hashes that agree by chance only make more stripes to merge.
        order = np.argsort((code & np.uint64(0xFFFFFFFFFF000000)) | (following >> np.uint64(40)))
        at, code, following, part = at[order], code[order], following[order], part[order]
        new = np.diff(code, prepend=code[:1] + np.uint64(1)) != 0
        entry = np.flatnonzero(new | (np.diff(following, prepend=following[:1]) != 0))
        stripe = np.flatnonzero(new[entry])
        first = entry[stripe]
        ends = np.append(stripe, len(entry))
        counts = np.diff(np.append(entry, len(at)))
        prefixes = words[at[first][:, None] + np.arange(length)]
        lang = langs.take(pa.array(at[first])).combine_chunks()
        lang = lang.cast(pa.string()) if isinstance(lang, pa.Array) else pa.concat_arrays([c.cast(pa.string()) for c in lang.chunks])
        return pa.RecordBatch.from_arrays(
            [lang, pa.array(code[first].view(np.int64)), _lists(prefixes.ravel(), np.arange(len(first) + 1) * length), _lists(following[entry], ends), _lists(counts, ends)],
            names=["lang", "code", "prefix", "next", "n"],
        )


def _merged(stripes: pa.Table, length: int) -> pa.Table:
    """Add up neighbouring stripes with the same prefix, follower by follower."""
    stripes = stripes.combine_chunks()
    lang, code, prefix, following, n = (stripes[name].chunk(0) for name in stripes.column_names)
    words = prefix.flatten().to_numpy().reshape(-1, length)
    same = (np.diff(code.to_numpy()) == 0) & (words[1:] == words[:-1]).all(axis=1) & (np.diff(lang.dictionary_encode().indices.to_numpy()) == 0)
    first = np.flatnonzero(np.append(True, ~same))
    number = np.repeat(np.cumsum(np.append(True, ~same)) - 1, following.value_lengths().to_numpy())
    following, n = following.flatten().to_numpy(), n.flatten().to_numpy()
    order = np.lexsort((following, number))
    number, following = number[order], following[order]
    entry = np.flatnonzero(np.append(True, (np.diff(number) != 0) | (np.diff(following) != 0)))
    ends = np.searchsorted(number[entry], np.arange(len(first) + 1))
    taken = pa.array(first)
    return pa.table([lang.take(taken), code.take(taken), prefix.take(taken), _lists(following[entry], ends), _lists(np.add.reduceat(n[order], entry), ends)], names=stripes.column_names)


def merged_stripes(rows: DataFrame, length: int, frequent: np.ndarray, hot: np.ndarray, least: int) -> DataFrame:
    """(lang, prefix, total, longer) for the frequent prefixes of ``length`` words.

    ``longer`` lists the phrases one word longer that occur ``least`` times or more,
    each with its code. A hot prefix has several rows.
    """
    sent = rows.sparkSession.sparkContext.broadcast((frequent, hot))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = _Text()
        for batch in batches:
            salts = _salts(batch.column(0))
            for at, group in chunks(batch.column(1).to_pylist()):
                text.add(group, batch.column(0).slice(at, len(group)), salts[at : at + len(group)])
                if text.size >= TOGETHER:
                    yield text.stripes(length, *sent.value)
                    text = _Text()
        if text.size:
            yield text.stripes(length, *sent.value)

    def finished(stripes: pa.Table) -> pa.RecordBatch:
        lang, _, prefix, following, n = (stripes[name].combine_chunks() for name in stripes.column_names)
        size = following.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(size)), size)
        following, counts = following.flatten().to_numpy(), n.flatten().to_numpy()
        kept = (counts >= least) & (following != OTHER)
        words = prefix.flatten().to_numpy().reshape(-1, length)
        phrases = np.column_stack([words[owner[kept]], following[kept]]).view(np.uint64)
        codes = _codes(phrases, _salts(lang)[owner[kept]])
        longer = pa.StructArray.from_arrays([_lists(phrases.ravel(), np.arange(len(phrases) + 1) * (length + 1)), pa.array(counts[kept]), pa.array(codes.view(np.int64))], names=["phrase", "a", "code"])
        ends = pa.array(np.searchsorted(owner[kept], np.arange(len(size) + 1)), pa.int32())
        totals = np.bincount(owner, counts, len(size)).astype(np.int64)
        return pa.RecordBatch.from_arrays([lang, prefix, pa.array(totals), pa.ListArray.from_arrays(ends, longer)], names=["lang", "prefix", "total", "longer"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            if len(batch):
                held.append(pa.table(batch))
                entries += len(batch.column("next").flatten())
            if entries > TOGETHER:
                merged = _merged(pa.concat_tables(held), length)
                yield finished(merged.slice(0, len(merged) - 1))
                # The last stripe may go on. It is one row from here, however many were added up.
                held = [merged.slice(len(merged) - 1).combine_chunks()]
                entries = 0
        if held:
            yield finished(_merged(pa.concat_tables(held), length))

    counted = rows.mapInArrow(count, "lang string, code long, prefix array<long>, next array<long>, n array<long>")
    sorted_stripes = counted.repartition("code").sortWithinPartitions("code", "lang", "prefix")
    return sorted_stripes.mapInArrow(merge, "lang string, prefix array<long>, total long, longer array<struct<phrase array<long>, a long, code long>>")


def stripe_levels(rows: DataFrame, words: DataFrame, least: int, longest: int) -> DataFrame:
    """Merged stripes of all frequent prefixes of 1 to ``longest`` - 1 words."""
    everything = words.agg(F.sum("n")).first()[0] or 0
    phrases = _word_hashes(words.where(F.col("n") >= least)).select("code", F.col("n").alias("a"))
    levels = []
    for length in range(1, longest):
        phrases = reliable_checkpoint(phrases)
        # At most HOT_SHARE phrases of one length can have so large a share of all words.
        hot = np.array([r.code for r in phrases.where(F.col("a") * HOT_SHARE > everything).collect()], np.int64).view(np.uint64)
        levels.append(reliable_checkpoint(merged_stripes(rows, length, hash_bits(phrases.select("code")), hot, least)))
        phrases = levels[-1].select(F.inline("longer")).select("code", "a")
    stripes = levels[0]
    for level in levels[1:]:
        stripes = stripes.union(level)
    return stripes


def scored_phrases(stripes: DataFrame, redundant_percent: int) -> DataFrame:
    """(lang, phrase, a, cut) of all phrases that no longer one makes redundant; ``cut`` has score, k, l and r."""
    totals = stripes.groupBy("lang", F.col("prefix").alias("part")).agg(F.sum("total").alias("f"), F.max(F.array_max(F.transform("longer", lambda x: x["a"]))).alias("after"))
    phrases = stripes.select("lang", F.inline("longer")).drop("code")
    size = F.size("phrase")
    halves = lambda k: F.array(
        F.struct(k.alias("k"), F.lit(True).alias("left"), F.slice("phrase", 1, k).alias("part")),
        F.struct(k.alias("k"), F.lit(False).alias("left"), F.slice("phrase", k + 1, size - k).alias("part")),
    )
    parts = phrases.select("lang", "phrase", "a", F.inline(F.flatten(F.transform(F.sequence(F.lit(1), size - 1), halves))))
    of = lambda k, left: F.max(F.when((F.col("k") == k) & (F.col("left") == left), F.col("f")))
    sides = [(k, of(k, True).alias(f"l{k}"), of(k, False).alias(f"r{k}")) for k in range(1, LONGEST)]
    cut = parts.join(totals.drop("after"), ["lang", "part"]).groupBy("lang", "phrase", "a").agg(*(c for _, l, r in sides for c in (l, r)))

    def score(k: int) -> Column:
        # Decimals, as the product may pass 64 bits.
        value = F.expr(f"cast({SCALE} as decimal(7, 0)) * cast(a as decimal(20, 0)) div cast(l{k} + r{k} as decimal(20, 0))")
        return F.when(F.col(f"l{k}").isNotNull(), F.struct(value.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))

    cut = cut.select("lang", "phrase", "a", F.least(*(score(k) for k, _, _ in sides)).alias("cut"))
    # A phrase is part of a frequent longer one only if it is part of one that is one word longer and as frequent.
    before = phrases.where(size > 2).groupBy("lang", F.slice("phrase", 2, size - 1).alias("part")).agg(F.max("a").alias("after"))
    longer = totals.where(F.size("part") > 1).select("lang", "part", "after").union(before).groupBy("lang", "part").agg(F.max("after").alias("longer"))
    covered = (cut["lang"] == longer["lang"]) & (cut["phrase"] == longer["part"]) & (100 * longer["longer"] >= redundant_percent * cut["a"])
    return cut.join(longer, covered, "left_anti")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", top: int = 2000, least: int = LEAST_COUNT, redundant_percent: int = REDUNDANT_PERCENT) -> DataFrame:
    """The phrases of each language whose words occur together most of the time.

    A phrase has 2 to LONGEST words within a piece of text between the signs
    ``.,;:!?`` and line ends, with A-Z as a-z, and occurs ``least`` times or more. It is
    cut in two where its parts, of counts ``l`` and ``r``, predict it worst:
    ``score`` is SCALE * a / (l + r), rounded down, and the first of equal cuts counts.
    Phrases are left out if a longer one has ``redundant_percent`` % of their count.

    Returns the first ``top`` of each language by score, count and text: ``lang``,
    ``rank``, ``phrase``, ``a`` (its count), ``l``, ``r``, ``n`` (words of the
    language) and ``score``. A null language is ``und``, a null text counts as empty,
    and repeated rows count each time. Words compare by 64-bit hashes.
    """
    rows = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = reliable_checkpoint(word_counts(rows))
    found = scored_phrases(stripe_levels(rows, words, least, LONGEST), redundant_percent)
    best = [F.desc("cut.score"), F.desc("a")]
    # Phrases at the last place stay together until their texts are known.
    first = reliable_checkpoint(found.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= top))
    names = _word_hashes(words.where(F.col("n") >= least)).select("lang", "hash", "word")
    spelled = (
        first.select("lang", "a", "cut", "phrase", F.posexplode("phrase").alias("at", "hash"))
        .join(names, ["lang", "hash"])
        .groupBy("lang", F.col("phrase").alias("hashes"), "a", "cut")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    )
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long")).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
