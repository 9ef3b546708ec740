"""Whole-document log-likelihood under a gated recurrent language model.

Every word of the training documents is counted. The most frequent ones make the
model's vocabulary; the others share one place in it and divide its probability
by their counts. A word's probability is factored into that of its class and
that of the word within the class, so neither softmax is long.

Each partition trains on its own documents by truncated backpropagation, and
Spark averages the weights after each round. Every training document is used in
one round. For scoring, the state is carried from window to window to the end of
a document.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapstar.llm.words import Words, chunks, hash_words
from snapstar.session import reliable_checkpoint

#: Vocabulary of the network: classes times words in each, the last word for all others.
CLASSES, MEMBERS, UNITS = 32, 32, 16
OTHER = CLASSES * MEMBERS - 1
#: Words whose counts are sent to the tasks (16 bytes each); the others are joined.
FREQUENT_WORDS = 1 << 18
ROUNDS, WINDOW, RATE = 4, 16, 0.02
#: Scoring carries the state on, so its windows may be longer: the scores are the same, with fewer steps.
SCORING_WINDOW = 256
TRAINING_LANES, SCORING_LANES = 192, 256
#: In training a longer document is cut into parts of this many words, so that lanes end together.
PART_WORDS = 2048
#: Words held by a task at once, at least one document.
MOST_WORDS = 4_000_000
END = np.uint64(0x656E64)

_SHAPES = {"x": (OTHER + 1, 3 * UNITS), "u": (UNITS, 3 * UNITS), "c": (UNITS, CLASSES), "cb": (CLASSES,), "w": (CLASSES, UNITS, MEMBERS), "wb": (CLASSES, MEMBERS)}


def with_end(words: Words, i: int) -> np.ndarray:
    return np.append(words.of(i), END)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_shares(x: np.ndarray, at: tuple[np.ndarray, np.ndarray], whole: bool) -> np.ndarray:
    """Log softmax of one value in each row of ``x``; with ``whole``, ``x`` becomes that of all of them."""
    x -= x.max(axis=-1, keepdims=True)
    total = np.log(np.exp(x).sum(axis=-1))
    chosen = x[at] - total
    if whole:
        x -= total[:, None]
    return chosen


def initial_weights(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights, with the word frequencies as the biases of both softmaxes."""
    draw = np.random.default_rng(3)
    weights = {name: (draw.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in _SHAPES.items()}
    share = (counts + 1.0).reshape(CLASSES, MEMBERS)
    weights["cb"], weights["wb"] = np.log(share.sum(axis=1)).astype(np.float32), np.log(share).astype(np.float32)
    return weights


@dataclass
class Lanes:
    """Documents side by side: time runs down the rows, and each lane holds whole documents in turn."""

    ids: np.ndarray
    start: np.ndarray
    used: np.ndarray
    places: list[tuple[int, int, int]]

    @classmethod
    def pack(cls, texts: Sequence[np.ndarray], most: int) -> Lanes:
        total, longest = sum(map(len, texts)), max(map(len, texts))
        n = max(1, min(most, len(texts), -(-total // max(longest, WINDOW))))
        loads, places = [(0, lane) for lane in range(n)], [(0, 0, 0)] * len(texts)
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
            at, lane = heapq.heappop(loads)
            places[i] = lane, at, at + len(texts[i])
            heapq.heappush(loads, (places[i][2], lane))
        shape = max(at for at, _ in loads), n
        lanes = cls(np.zeros(shape, np.int16), np.zeros(shape, bool), np.zeros(shape, bool), places)
        for text, (lane, at, stop) in zip(texts, places, strict=True):
            lanes.ids[at:stop, lane] = text
            lanes.start[at, lane] = True
            lanes.used[at:stop, lane] = True
        return lanes


class Network:
    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = {k: v.copy() for k, v in weights.items()}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
        self.steps = 0

    def run(self, lanes: Lanes, learn: bool = False) -> np.ndarray:
        """Natural log probability of every word; with ``learn`` the weights follow each window."""
        out = np.zeros(lanes.ids.shape, np.float32)
        state = np.zeros((lanes.ids.shape[1], UNITS), np.float32)
        window = WINDOW if learn else SCORING_WINDOW
        for at in range(0, len(out), window):
            part = slice(at, at + window)
            state, out[part] = self._window(lanes.ids[part], ~lanes.start[part], lanes.used[part], state, learn)
        return out

    def _window(self, ids: np.ndarray, carry: np.ndarray, used: np.ndarray, state: np.ndarray, learn: bool):
        w, n = self.weights, UNITS
        before, kept = np.empty((*ids.shape, n), np.float32), []
        inputs = w["x"][ids]
        for t in range(len(ids)):
            before[t] = state = state * carry[t][:, None]
            inner = state @ w["u"]
            gates = _sigmoid(inputs[t, :, : 2 * n] + inner[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(inputs[t, :, 2 * n :] + reset * inner[:, 2 * n :])
            if learn:
                kept.append((keep, reset, new, inner[:, 2 * n :]))
            state = new + keep * (state - new)

        hidden, flat = before.reshape(-1, n), ids.ravel()
        group, member = flat // MEMBERS, flat % MEMBERS
        row = np.arange(len(flat))
        of_class = hidden @ w["c"] + w["cb"]
        score = _log_shares(of_class, (row, group), learn)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(CLASSES + 1))
        weight = used.ravel().astype(np.float32) / max(1, used.sum())
        if learn:
            grads = {k: np.zeros_like(v) for k, v in w.items()}
            error = np.exp(of_class, out=of_class)
            error[row, group] -= 1
            error *= weight[:, None]
            grads["c"], grads["cb"] = hidden.T @ error, error.sum(axis=0)
            back = error @ w["c"].T
        for k in np.flatnonzero(np.diff(edges)):
            mine = order[edges[k] : edges[k + 1]]
            inside = hidden[mine] @ w["w"][k] + w["wb"][k]
            at = np.arange(len(mine)), member[mine]
            score[mine] += _log_shares(inside, at, learn)
            if learn:
                error = np.exp(inside, out=inside)
                error[at] -= 1
                error *= weight[mine][:, None]
                grads["w"][k], grads["wb"][k] = hidden[mine].T @ error, error.sum(axis=0)
                back[mine] += error @ w["w"][k].T
        if learn:
            self._learn(ids, carry, before, kept, back.reshape(before.shape), grads)
        return state, np.where(used, score.reshape(ids.shape), 0)

    def _learn(self, ids, carry, before, kept, back, grads) -> None:
        w, n = self.weights, UNITS
        to_inner, to_input = (np.empty((*ids.shape, 3 * n), np.float32) for _ in range(2))
        later = np.zeros_like(before[0])
        for t in reversed(range(len(ids))):
            keep, reset, new, inner = kept[t]
            to_new = later * (1 - keep) * (1 - new * new)
            to_input[t, :, :n] = later * (before[t] - new) * keep * (1 - keep)
            to_input[t, :, n : 2 * n] = to_new * inner * reset * (1 - reset)
            to_input[t, :, 2 * n :] = to_new
            to_inner[t, :, : 2 * n] = to_input[t, :, : 2 * n]
            to_inner[t, :, 2 * n :] = to_new * reset
            later = (later * keep + to_inner[t] @ w["u"].T + back[t]) * carry[t][:, None]
        grads["u"] = before.reshape(-1, n).T @ to_inner.reshape(-1, 3 * n)
        flat = ids.ravel()
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.diff(flat[order], prepend=-1))
        grads["x"][flat[order[first]]] = np.add.reduceat(to_input.reshape(-1, 3 * n)[order], first, axis=0)
        self.steps += 1
        scale = RATE * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for name, grad in grads.items():
            mean, square = self.moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            w[name] -= scale * mean / (np.sqrt(square) + 1e-6)


def _groups(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, int, list[np.ndarray]]]:
    """(batch, number of its first row, word hashes of each text) in groups of bounded size."""
    for batch in batches:
        group, first, size = [], 0, 0
        for at, texts in chunks(batch.column(column).to_pylist()):
            words = hash_words(texts, lower=True)
            if group and size + len(words.hashes) > MOST_WORDS:
                yield batch, first, group
                group, first, size = [], at, 0
            group += [with_end(words, i) for i in range(len(texts))]
            size += len(words.hashes)
        if group:
            yield batch, first, group


@dataclass
class Vocabulary:
    """Counts of the frequent words, sorted by hash; ``ids`` are their places in the network."""

    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in the vocabulary, whether it is the word's own) of each word."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        place = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return place, self.hashes[place] == words

    def network_ids(self, words: np.ndarray) -> np.ndarray:
        place, known = self.find(words)
        return np.where(known, self.ids[place] if len(self.ids) else OTHER, OTHER).astype(np.int16)

    def top(self) -> Vocabulary:
        """The words that have places of their own in the network."""
        own = self.ids < OTHER
        return Vocabulary(self.hashes[own], self.counts[own], self.ids[own])


def count_words(rows: DataFrame) -> DataFrame:
    """(word, n) over all texts: the hash of each word, and how often it comes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, group in _groups(batches, 0):
            words, n = np.unique(np.concatenate(group), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return rows.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train_network(rows: DataFrame, vocabulary: Vocabulary, other: int, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Weights after one pass over all rows (``key``, ``text``), averaged after each round."""
    spark, top = rows.sparkSession, vocabulary.top()
    counts = np.zeros(OTHER + 1)
    counts[top.ids], counts[OTHER] = top.counts, other
    weights = initial_weights(counts)
    for number in range(rounds):
        sent = spark.sparkContext.broadcast((top, weights))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            top, weights = sent.value
            network, size = Network(weights), 0
            for _, _, group in _groups(batches, 0):
                parts = [words[at : at + PART_WORDS] for words in group for at in range(0, len(words), PART_WORDS)]
                network.run(Lanes.pack([top.network_ids(words) for words in parts], TRAINING_LANES), learn=True)
                size += sum(map(len, group))
            if size:
                values = np.concatenate([v.ravel() for v in network.weights.values()]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values * size), pa.array(np.full(len(values), size))], names=["i", "value", "size"])

        part = rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(rounds)) == number).select("text")
        means = part.mapInArrow(run, "i int, value double, size long").groupBy("i").agg((F.sum("value") / F.sum("size")).alias("mean")).toArrow()
        if means.num_rows:
            flat = np.zeros(means.num_rows, np.float32)
            flat[means["i"].to_numpy()] = means["mean"].to_numpy()
            ends = np.cumsum([v.size for v in weights.values()])[:-1]
            weights = {k: v.reshape(_SHAPES[k]) for k, v in zip(weights, np.split(flat, ends), strict=True)}
        sent.unpersist()
    return weights


def score_documents(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 likelihood of every whole text, learned from the rows where ``training`` holds.

    A-Z count as a-z, and each text ends with an end token. Returns one row for
    each input row with ``key``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (by word counts alone, one added
    to each and to a word never seen) and ``score`` (by the network). A null
    text counts as empty: an end token alone. Without training rows every token
    is unseen.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.where("training")
    counted = reliable_checkpoint(count_words(learned))
    total, distinct = counted.select(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    hashes, counts = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    rank = np.lexsort((hashes, -counts))
    ids = np.empty(len(hashes), np.int64)
    ids[rank] = np.minimum(np.arange(len(hashes)), OTHER)
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], counts[order], ids[order])
    top = vocabulary.top()
    # All words without a place of their own, each with one added, and one for the unseen.
    other = total - int(top.counts.sum()) + distinct - len(top.hashes) + 1
    weights = train_network(learned, vocabulary, other)
    sent = spark.sparkContext.broadcast((vocabulary, weights))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = sent.value
        network = Network(weights)
        logs = np.log10(vocabulary.counts + 1.0)
        for batch, first, group in _groups(batches, 1):
            texts, base, low, known, others, rare, times = [], [], [], [], [], [], []
            for words in group:
                place, own = vocabulary.find(words)
                ids = np.where(own, vocabulary.ids[place] if len(logs) else OTHER, OTHER)
                value = np.where(own, logs[place] if len(logs) else 0, 0)
                unlisted, n = np.unique(words[~own], return_counts=True)
                texts.append(ids.astype(np.int16))
                base.append(value.sum())
                low.append(value[ids == OTHER].sum())
                known.append(int(own.sum()))
                others.append(int((ids == OTHER).sum()))
                rare.append(unlisted.view(np.int64))
                times.append(n)
            lanes = Lanes.pack(texts, SCORING_LANES)
            values = network.run(lanes)
            scores = [float(values[at:stop, lane].sum(dtype=np.float64)) / np.log(10) for lane, at, stop in lanes.places]
            offsets = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            row = np.frombuffer(os.urandom(8 * len(group)), np.int64)
            columns = [pa.array(row), pa.array(list(map(len, group)), pa.int64()), pa.array(known, pa.int64()), pa.array(others, pa.int64()), pa.array(base), pa.array(np.array(low) + scores)]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(v))) for v in (rare, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(group)), *columns, *lists], names=["key", "row", "n_tokens", "known", "others", "base", "score", "rare", "times"])

    # Stored once: the row numbers tell repeated keys apart and must not be drawn again.
    scored = reliable_checkpoint(
        rows.select("key", "text").mapInArrow(run, f"key {kind}, row long, n_tokens long, known long, others long, base double, score double, rare array<long>, times array<long>")
    )
    pairs = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("p")).select("row", F.col("p.rare").alias("word"), F.col("p.times").alias("times"))
    joined = pairs.join(counted, "word").groupBy("row").agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("tail"))
    found, tail = F.coalesce("found", F.lit(0)), F.coalesce("tail", F.lit(0.0))
    return scored.join(joined, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("known") + found).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + tail - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + tail - F.col("others") * F.log10(F.lit(float(other)))).alias("score"),
    )
