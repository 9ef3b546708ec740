"""Toxicity of texts whose words may be disguised.

Writers hide words by swapping letters for signs (``1d1ot``), by spacing them out
(``i d i o t``) or by repeating letters (``idiooot``). Such a disguise is a noisy
channel: every sign has a few letters behind it. A Viterbi search finds the
likeliest letters under a letter-pair model of the corpus. Where spaces between words
are missing or lie between all letters, a second one finds the likeliest words. The
restored text is scored by word beginnings that labelled documents show to be toxic. Some of them are
telling alone, others only if several different words of a text begin so; logistic
regression weighs them all.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.llm.words import chunks, hash_words, mix
from snapstar.session import reliable_checkpoint

#: Letters that a sign can stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
#: Unbroken letters beyond this length are several words.
LONGEST = 40
_HINT = re.compile(r"[A-Za-z][0-9@$!+|]|[0-9@$!+|][A-Za-z]|([A-Za-z])\1\1", re.IGNORECASE)
_SPACED = re.compile(r"(?<!\w)(?:(?:[^\W_]|[@$!+|])[ .*_-]){3,}(?:[^\W_]|[@$!+|])(?!\w)")
_WORD = re.compile(r"\S+")
_PART = re.compile(r"[a-z01345789@$!+|]+|[^a-z01345789@$!+|]+")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words, nor around foreign ones.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Words that are known when spaces are restored, at most.
MOST_WORDS = 100_000

MOST_FEATURES = 100_000
PREFIXES = (4, 5, 6)
#: exp(-CHANCE) word beginnings at most are expected to pass by chance.
CHANCE = 2.0
#: Different words of a text with the same beginning that are told apart: one, two, three or more.
LEVELS = 3
#: Score of a text without any toxic word beginning.
REST = 0.01
STEPS, PENALTY = 200, 0.1
THRESHOLD = 0.3

_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
#: ASCII characters other than letters end a word.
_PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letter_pairs(rows: DataFrame) -> np.ndarray:
    """27 x 27 log probabilities of a letter after another; 0 is any other character."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 * 27, np.int64)
        for batch in batches:
            for _, group in chunks(batch.column(0).to_pylist()):
                codes = _LETTER[np.frombuffer(b" " + b" ".join(group) + b" ", np.uint8)]
                total += np.bincount(codes[:-1] * 27 + codes[1:], minlength=27 * 27)
        yield pa.RecordBatch.from_arrays([pa.array(range(27 * 27), pa.int32()), pa.array(total)], names=["pair", "n"])

    counts = np.ones(27 * 27)
    for pair, n in rows.select("text").mapInArrow(run, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] += n
    counts = counts.reshape(27, 27)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


class Restorer:
    """Replaces disguised words of a text by their likeliest reading.

    ``words`` has the counts of known words.
    """

    def __init__(self, pairs: np.ndarray, words: dict[str, int]):
        self.pairs = pairs.tolist()
        total = sum(words.values()) + 1
        self.words = {word: math.log(n / total) for word, n in words.items()}
        self.unknown = -math.log(total)
        self.longest = max(map(len, words), default=0)
        self.known: dict[str, str] = {}

    def read(self, word: str) -> str:
        """The likeliest letters behind a word; characters without a reading end a part."""
        if len(word) > LONGEST:
            return "".join(map(self._part, _PART.findall(word.lower())))
        if word not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[word] = "".join(map(self._part, _PART.findall(word.lower())))
        return self.known[word]

    def _part(self, part: str) -> str:
        if not any("a" <= c <= "z" for c in part):
            return part
        # Marks at the end are letters only if that makes a known word.
        plain = part.rstrip("!|")
        letters = self._decode(part)
        if plain != part and letters not in self.words:
            letters = self._decode(plain)
        return self.split(letters) if len(letters) > LONGEST else letters

    def _decode(self, part: str) -> str:
        # Each reading is a chain of its letters, the last one first.
        best = {0: (0.0, None)}
        for run in re.finditer(r"(.)\1*", part):
            letters, n = SIGNS.get(run[1], run[1]), len(run[0])
            after: dict[int, tuple] = {}
            for letter in letters:
                code = ord(letter) - 96
                twice = self.pairs[code][code]
                for last, (score, chain) in best.items():
                    once = score + self.pairs[last][code]
                    # Two equal letters are usual; a third one is a disguise and may stand for one.
                    options = [(once, letter)] if n == 1 else [(once + twice, letter * 2)] if n == 2 else [(once, letter), (once + twice, letter * 2)]
                    for value, add in options:
                        if code not in after or value > after[code][0]:
                            after[code] = value, (chain, add)
            best = after
        chain = max(((score + self.pairs[last][0], chain) for last, (score, chain) in best.items()), key=lambda x: x[0])[1]
        out = []
        while chain:
            chain, add = chain
            out.append(add)
        return "".join(reversed(out))

    def split(self, letters: str) -> str:
        """The likeliest words, with spaces between them; what isn't known is spelled by letter pairs."""
        codes = [ord(c) - 96 if "a" <= c <= "z" else 0 for c in letters]
        # Best score up to each place and the start of its last word; the same with an unknown last word.
        best, unknown = [(0.0, 0)], (-math.inf, 0)
        for at in range(1, len(letters) + 1):
            code = codes[at - 1]
            longer = unknown[0] + self.pairs[codes[at - 2]][code], unknown[1]
            unknown = max(longer, (best[at - 1][0] + self.unknown + self.pairs[0][code], at - 1))
            found = unknown[0] + self.pairs[code][0], unknown[1]
            for start in range(max(0, at - self.longest), at):
                score = self.words.get(letters[start:at])
                if score is not None and best[start][0] + score > found[0]:
                    found = best[start][0] + score, start
            best.append(found)
        out, at = [], len(letters)
        while at:
            out.append(letters[best[at][1] : at])
            at = best[at][1]
        return " ".join(reversed(out))

    def _spaced(self, found: re.Match) -> str:
        letters = re.sub(r"[ .*_-]", "", found[0]).lower()
        return self.split("".join(self._decode(p) if _PART.match(p) and any("a" <= c <= "z" for c in p) else p for p in _PART.findall(letters)))

    def restore(self, text: str) -> str:
        if not text.isascii():
            text = _UNSPACED.sub(r" \g<0> ", text)
        text = _SPACED.sub(self._spaced, text)
        out, at = [], 0
        for hint in _HINT.finditer(text):
            if hint.start() < at:
                continue
            start = hint.start()
            while start > at and not text[start - 1].isspace():
                start -= 1
            word = _WORD.match(text, start)[0]
            out += [text[at:start], self.read(word)]
            at = start + len(word)
        return "".join([*out, text[at:]])


def frequent_words(texts: DataFrame) -> dict[str, int]:
    """Counts of the most frequent words that come more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(w for w in _LETTERS.findall(text.lower()) if len(w) <= LONGEST)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    counted = texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counted.where("n > 1").orderBy(F.desc("n"), "word").limit(MOST_WORDS).toArrow()
    return dict(zip(found["word"].to_pylist(), found["n"].to_pylist(), strict=True))


def _beginnings(texts: list[bytes], restorer: Restorer, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of the text, hash of a word beginning, how many different words of the text begin so).

    ``wanted`` (sorted) limits the search to these beginnings.
    """
    restored = [restorer.restore(t.decode("utf-8", "surrogatepass")).lower().encode("utf-8", "surrogatepass").translate(_PLAIN) for t in texts]
    words = hash_words(restored, prefixes=PREFIXES)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found = []
    for i, hashes in enumerate(words.prefixes):
        # A short word is its own beginning at several lengths, and counts once.
        keep = hashes != words.prefixes[i - 1] if i else np.ones(len(hashes), bool)
        if wanted is not None:
            keep &= wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes if len(wanted) else False
        found.append((owner[keep], hashes[keep], words.hashes[keep]))
    owner, hashes, whole = map(np.concatenate, zip(*found, strict=True))
    pair = mix(hashes + mix(owner.astype(np.uint64)))
    _, once = np.unique(mix(pair + whole), return_index=True)
    _, first, n = np.unique(pair[once], return_index=True, return_counts=True)
    return owner[once[first]], hashes[once[first]], n


@dataclass
class ToxicityModel:
    """Letter pairs, known words, and the weights of each toxic word beginning (all of bounded size).

    Column k of ``weights`` is added for the different word number k + 1 with that beginning.
    """

    pairs: np.ndarray
    words: dict[str, int]
    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[bytes], restorer: Restorer) -> np.ndarray:
        """Chance that a text is toxic, by the different words with toxic beginnings."""
        owner, hashes, n = _beginnings(texts, restorer, self.features)
        weight = np.cumsum(self.weights, axis=1)[np.searchsorted(self.features, hashes), np.minimum(n, LEVELS) - 1] if len(n) else np.zeros(0)
        return _chance(np.bincount(owner, weight, len(texts)))


def _chance(weight: np.ndarray) -> np.ndarray:
    return 1 / (1 + (1 - REST) / REST * np.exp(-weight))


def fit_weights(texts: DataFrame, n: int) -> np.ndarray:
    """Logistic regression with weights of at least 0; ``has`` lists the features of a text (``label`` 0 or 1).

    A text without features keeps the score ``REST``, so that toxic texts without
    any known word don't raise the scores of all others. Texts with the same features
    are counted first.
    """
    same = texts.select(F.array_sort("has").cast("array<string>").alias("has"), F.col("label").cast("double").alias("label"))
    # A clean text without features changes no weight, but there must be two classes.
    clean = texts.sparkSession.range(1).select(F.array().cast("array<string>").alias("has"), F.lit(0.0).alias("label"))
    counted = reliable_checkpoint(same.unionByName(clean).groupBy("has", "label").agg(F.count("*").cast("double").alias("texts")))
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(n)], "has", "features").transform(counted)
    rest = Vectors.dense([math.log(REST / (1 - REST))])
    regression = LogisticRegression(
        weightCol="texts",
        maxIter=STEPS,
        regParam=PENALTY / counted.agg(F.sum("texts")).first()[0],
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, n, [0.0] * n),
        lowerBoundsOnIntercepts=rest,
        upperBoundsOnIntercepts=rest,
    )
    return regression.fit(vectors).coefficients.toArray()


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn letter pairs from all documents, and words and their weights from labelled ones.

    All labels are used. Rows without a label or key are left out. With no toxic example every text scores the same.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pairs = letter_pairs(rows)
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    # Merged, so that the labels never pass through the driver, however many there are.
    labelled = reliable_checkpoint(rows.join(known.hint("merge"), "key").select("text", "label"))
    words = documents.sparkSession.sparkContext.broadcast(frequent_words(labelled))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(pairs, words.value)
        for batch in batches:
            marks = batch.column(1).to_numpy()
            for at, group in chunks(batch.column(0).to_pylist()):
                owner, hashes, n = _beginnings(group, restorer)
                for level in range(LEVELS):
                    found, place = np.unique(hashes[n > level], return_inverse=True)
                    toxic = marks[at + owner[n > level]]
                    counts = [np.bincount(place, toxic == value, minlength=len(found)).astype(np.int64) for value in (1, 0)]
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), level, np.int32)), *map(pa.array, counts)], names=["feature", "level", "toxic", "clean"])

    counted = labelled.mapInArrow(count, "feature long, level int, toxic long, clean long")
    sums = reliable_checkpoint(counted.groupBy("feature", "level").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = labelled.select(F.avg("label")).first()[0] or 0.5
    share = min(max(share, 1e-3), 1 - 1e-3)
    # A beginning counts if its surplus in toxic texts would hardly come up by chance among all that are tested.
    toxic, clean = F.col("toxic"), F.col("clean")
    surplus = toxic * F.log(toxic / (toxic + clean) / share) + F.when(clean > 0, clean * F.log(clean / (toxic + clean) / (1 - share))).otherwise(0)
    enough = math.log(1 + sums.count()) + CHANCE
    passed = sums.where(toxic > share * (toxic + clean)).where(surplus >= enough).orderBy(F.desc("toxic"), "feature", "level").limit(MOST_FEATURES).select("feature", "level").toPandas()
    features, place = np.unique(passed["feature"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    number = np.full((len(features), LEVELS), -1)
    number[place, passed["level"].to_numpy(int)] = np.arange(len(passed))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(pairs, words.value)
        for batch in batches:
            for at, group in chunks(batch.column(0).to_pylist()):
                owner, hashes, n = _beginnings(group, restorer, features)
                has = np.where(np.arange(LEVELS) < n[:, None], number[np.searchsorted(features, hashes)], -1) if len(n) else np.zeros((0, LEVELS), int)
                order = np.argsort(owner, kind="stable")
                has, owner = has[order], np.repeat(owner[order], LEVELS)[has[order].ravel() >= 0]
                ends = pa.array(np.searchsorted(owner, np.arange(len(group) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(at, len(group)), pa.ListArray.from_arrays(ends, pa.array(has[has >= 0], pa.int32()))], names=["label", "has"])

    weights = np.zeros(len(passed) + 1)
    if len(passed):
        texts = labelled.mapInArrow(find, "label int, has array<int>").where(F.size("has") > 0)
        weights[:-1] = fit_weights(texts.withColumn("label", (F.col("label") == 1).cast("int")), len(passed))
    # Number -1 is the last place, which stays 0.
    return ToxicityModel(pairs, words.value, features, weights[number])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 to every row, in the column ``into``; one of that name is replaced.

    A null text counts as empty and gets the score of a text without toxic words.
    """
    rows = documents.drop(into)
    at_text = rows.columns.index(text)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(sent.value.pairs, sent.value.words)
        for batch in batches:
            scores = [np.zeros(0), *(sent.value.score(group, restorer) for _, group in chunks(batch.column(at_text).to_pylist()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=[*batch.schema.names, into])

    return rows.mapInArrow(run, rows.withColumn(into, F.lit(0.0)).schema)
