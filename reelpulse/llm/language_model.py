"""A hashed maximum-entropy language model: how likely a text is, word by word.

The model gives the probability of a word's class, given the words before it,
times that of the word within its class. Common words are classes of their own;
the others are grouped by a hash of their endings, which tells languages and
kinds of words apart. Hashed features of the two words before, each by itself
(the farther one skips a word) and as a pair, have a weight for each class.

All that the weights depend on is how often each class follows each context, so
every word of the corpus is counted once and the weights are fitted to the
counts. A weight's gradient is the difference between how often its feature and
class were seen together and how often the model expects them; tasks add both up
over their contexts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.near_duplicates import FOLD, mixed
from reelpulse.sources.store import materialize

# Classes: so many common words, and so many groups of the other words by their last ENDING bytes.
COMMON, GROUPS, ENDING = 64, 64, 3
CLASSES = COMMON + GROUPS
# Features of a context, and the rows of weights that all of them share.
FEATURES, ROWS = 4, 4096
# Words that tasks keep with their counts; those of all other words are joined.
KNOWN_WORDS = 200_000
# Steps of the fit, and how many times each weight counts as seen and expected without effect, which keeps rare features' weights near 0.
STEPS, PRIOR = 15, 2.0
# Stands for the end of a text; no word has it.
END = b"\n"
# Added to each word's count in the plain model.
ADDED = 0.1
# Different words that a task counts before it passes their counts on.
HELD_WORDS = 500_000
CODES = 2_000_000


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, and the end."""
    return [*(text or b"").translate(FOLD).split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """hash, group, n and word of each token of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for text in b.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > HELD_WORDS:
                    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
                    counts.clear()
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    each = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return each.groupBy("word").agg(F.sum("n").alias("n")).select(F.xxhash64("word").alias("hash"), ending_group(F.col("word")).alias("group"), "n", "word")


def ending_group(word: Column) -> Column:
    """The group of a word that isn't common."""
    return (COMMON + F.crc32(F.when(F.length(word) > ENDING, F.substring(word, -ENDING, ENDING)).otherwise(word)) % GROUPS).cast("int")


def group_of(word: bytes) -> int:
    """The same as ``ending_group``, inside tasks."""
    return COMMON + zlib.crc32(word[-ENDING:]) % GROUPS


@dataclass
class Vocabulary:
    """Numbers, classes and counts of the most frequent words; ``within`` has the number of tokens, words and words seen once of each class."""

    known: dict[bytes, int]
    groups: np.ndarray
    counts: np.ndarray
    within: np.ndarray
    n_tokens: int
    n_words: int

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; -1 for all but the most frequent ones."""
        return np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))

    def classes(self, words: list[bytes], numbers: np.ndarray) -> np.ndarray:
        found = np.append(self.groups, 0)[numbers]
        rare = np.flatnonzero(numbers < 0)
        found[rare] = [group_of(words[k]) for k in rare.tolist()]
        return found

    def new_words(self) -> np.ndarray:
        """For each class, how likely a word in it is new: as likely as words seen once were when they came."""
        tokens, _, once = self.within.T
        return np.where(tokens > 0, np.clip((once + ADDED) / (tokens + 2 * ADDED), 1e-9, 0.5), 0.5)


def learn_words(counts: DataFrame) -> Vocabulary:
    """The vocabulary behind ``counts``, as from ``word_counts``."""
    rows = counts.orderBy(F.desc(F.col("word") == F.lit(END)), F.desc("n"), "word").limit(KNOWN_WORDS).select("word", "group", "n").toArrow()
    groups, n = rows["group"].to_numpy().astype(np.int64), rows["n"].to_numpy()
    within = np.zeros((CLASSES, 3), np.int64)
    for r in counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("words"), F.sum((F.col("n") == 1).cast("int")).alias("once")).collect():
        within[r.group] = r.n, r.words, r.once
    total = within.sum(axis=0)
    for k, (g, c) in enumerate(zip(groups[:COMMON].tolist(), n.tolist(), strict=False)):  # common words leave their groups
        within[k] = c, 1, c == 1
        within[g] -= within[k]
    groups[:COMMON] = np.arange(len(groups[:COMMON]))
    return Vocabulary({bytes(w): k for k, w in enumerate(rows["word"].to_pylist())}, groups, n, within, int(total[0]), int(total[1]))


def context_counts(docs: DataFrame, words: Broadcast) -> DataFrame:
    """before (class) and counts: how often each class comes after ``before`` and each other class (long values, row by row)."""
    square = CLASSES**2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, size = np.zeros(CLASSES * square, np.int64), [], 0
        for b in batches:
            for text in b.column(0):
                each = tokens(text.as_py())
                own = words.value.classes(each, words.value.numbers(each))
                held.append(context_codes(own) * CLASSES + own)
                size += len(own)
                if size > CODES:
                    found += np.bincount(np.concatenate(held), minlength=len(found))
                    held, size = [], 0
        if held:
            found += np.bincount(np.concatenate(held), minlength=len(found))
        rows = found.reshape(CLASSES, square)
        some = np.flatnonzero(rows.any(axis=1))
        yield pa.record_batch([pa.array(some, pa.int32()), pa.array([rows[k].tobytes() for k in some], pa.binary())], names=["before", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for k, counts in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["before", "counts"])

    each = docs.select(F.col("text").cast("binary")).mapInArrow(count, "before int, counts binary")
    return each.repartition("before").mapInArrow(add, "before int, counts binary")


def context_codes(classes: np.ndarray) -> np.ndarray:
    """The classes of the two tokens before each one, as one number; an end comes before the first."""
    before = np.concatenate([np.zeros(2, np.int64), classes[:-1]])
    return before[:-1] * CLASSES + before[1:]


def feature_rows(contexts: np.ndarray) -> np.ndarray:
    """The weight rows of each context: of any, of the last class, of the one before it, and of both."""
    farther, last = np.divmod(contexts.astype(np.uint64), np.uint64(CLASSES))
    kinds = np.stack([np.zeros_like(last), last + np.uint64(1 << 20), farther + np.uint64(2 << 20), contexts.astype(np.uint64) + np.uint64(3 << 20)], axis=1)
    return (mixed(kinds) % np.uint64(ROWS)).astype(np.int64)


def log_odds(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's probability in each context."""
    scores = weights[rows].sum(axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def feature_sums(counts: DataFrame, of_contexts: Callable[[np.ndarray, np.ndarray], np.ndarray], start: np.ndarray) -> np.ndarray:
    """``start`` (feature row, class) plus what ``of_contexts`` gives for each class in the contexts that have the feature.

    ``of_contexts`` takes how often each class was seen after each context, and the contexts' feature rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((ROWS, CLASSES))
        for b in batches:
            for before, cells in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                seen = np.frombuffer(cells.as_py(), np.int64).reshape(CLASSES, CLASSES)
                rows = feature_rows(before * CLASSES + np.arange(CLASSES))
                order = np.argsort(rows, axis=None)
                some, starts = np.unique(rows.ravel()[order], return_index=True)
                found[some] += np.add.reduceat(of_contexts(seen, rows)[order // FEATURES], starts)
        some = np.flatnonzero(found.any(axis=1))
        yield pa.record_batch([pa.array(some), pa.array([r.tobytes() for r in found[some]], pa.binary())], names=["row", "sums"])

    parts, sums = counts.mapInArrow(add, "row long, sums binary").toArrow(), start.copy()
    np.add.at(sums, parts["row"].to_numpy(), np.frombuffer(b"".join(parts["sums"].to_pylist())).reshape(-1, CLASSES))
    return sums


def learn_weights(counts: DataFrame) -> np.ndarray:
    """The weights (feature row, class) under which ``counts`` are likeliest, by distributed gradient steps.

    Each weight moves along its gradient by the logarithm of seen over expected
    counts, divided by the number of features that act together. So all weights
    can move at once, and the likelihood never falls. What was seen is the same
    in all steps and gathered once.
    """
    spark = counts.sparkSession
    weights = np.zeros((ROWS, CLASSES))
    seen = feature_sums(counts, lambda seen, rows: seen, np.full_like(weights, PRIOR))
    for _ in range(STEPS):
        shared = spark.sparkContext.broadcast(weights.astype(np.float32))

        def expected(seen: np.ndarray, rows: np.ndarray, shared: Broadcast = shared) -> np.ndarray:
            return seen.sum(axis=1, keepdims=True) * np.exp(log_odds(shared.value, rows))

        weights += np.log(seen / feature_sums(counts, expected, PRIOR * np.exp(weights))) / FEATURES
        shared.destroy()
    return weights


@dataclass
class LanguageModel:
    words: Vocabulary
    # log10 of the probability of a class after each context.
    after: np.ndarray
    # hash and n of every word.
    counts: DataFrame


def learn(docs: DataFrame) -> LanguageModel:
    """A model of the texts in ``docs`` (text; other columns are ignored); null texts are empty."""
    counts = materialize(word_counts(docs))
    words = learn_words(counts)
    shared = docs.sparkSession.sparkContext.broadcast(words)
    weights = learn_weights(materialize(context_counts(docs, shared)))
    after = log_odds(weights, feature_rows(np.arange(CLASSES**2))) / np.log(10)
    return LanguageModel(words, after.astype(np.float32), counts.select("hash", "n"))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs`` (doc_id, text; other columns are ignored).

    Tokens are the words and one end. base_score is the sum of log10 of the tokens'
    relative frequencies in training, each count raised by ADDED; score is the
    model's log10 probability of the text. Both take a word that training lacks as
    one event, the new word (of its class). n_known counts tokens that training
    had. Null texts are empty: one end. Repeated rows get equal results; an empty
    table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.after))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, after = shared.value
        new, total = words.new_words(), words.n_tokens + ADDED * (words.n_words + 1)
        inside, new = np.log10(1 - new) - np.log10(np.maximum(words.within[:, 0], 1)), np.log10(new)
        plain_of, own_of = np.log10((words.counts + ADDED) / total), inside[words.groups] + np.log10(words.counts)
        for b in batches:
            rows = []
            for text in b.column(1):
                each = tokens(text.as_py())
                numbers = words.numbers(each)
                classes, known = words.classes(each, numbers), numbers[numbers >= 0]
                rare = Counter(each[k] for k in np.flatnonzero(numbers < 0).tolist())
                groups = [group_of(w) for w in rare]
                own = after[context_codes(classes), classes].sum(dtype=float) + own_of[known].sum()
                rows.append((len(each), len(known), float(plain_of[known].sum()), float(own), list(rare), list(rare.values()), inside[groups].tolist(), new[groups].tolist()))
            columns = zip(*rows, strict=True) if rows else [[]] * 8
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
            yield pa.record_batch([b.column(0), *map(pa.array, columns, kinds)], names=["doc_id", "n_tokens", "n_known", "base", "own", "rare", "times", "inside", "new"])

    kind = "doc_id long, n_tokens long, n_known long, base double, own double, rare array<binary>, times array<long>, inside array<double>, new array<double>"
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(own, kind)
    rare = F.arrays_zip(F.transform("rare", lambda w: F.xxhash64(w)).alias("hash"), "times", "inside", "new")
    scored = materialize(scored.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_tokens", "n_known", "base", "own", rare.alias("rare")))
    each = scored.select("row", F.explode("rare").alias("w")).select("row", "w.*").join(model.counts, "hash", "left")
    n, total = F.coalesce("n", F.lit(0)), model.words.n_tokens + ADDED * (model.words.n_words + 1)
    joined = each.groupBy(F.col("row").alias("of_row")).agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((n + ADDED) / total)).alias("more_base"),
        F.sum(F.col("times") * F.when(n > 0, F.col("inside") + F.log10(n)).otherwise(F.col("new"))).alias("more_own"))
    found = scored.join(joined, F.col("row") == F.col("of_row"), "left")
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return found.select("doc_id", "n_tokens", plus("n_known", "more_known").alias("n_known"), F.lit(model.words.n_tokens).cast("long").alias("train_tokens"),
                        plus("base", "more_base").alias("base_score"), plus("own", "more_own").alias("score"))
