"""Language identification: frequent words first, then ever shorter character runs.

A word that a language uses often is scored by its frequency there. Any other
word is read as character runs, each scored at the longest length the model
knows. The language under which all words together are likeliest wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.sources.store import materialize

# Least share of a language's words or character runs that the model keeps: at most 1 / share entries for each language and length.
WORD_SHARE, RUN_SHARE = 5e-6, 2e-5
LONGEST_RUN = 4
# Log frequency of what a language doesn't know.
UNKNOWN = math.log(1e-7)
UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 1_000_000


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, list[float]]
    runs: dict[str, list[float]]


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word, n over all documents with text and lang; words are runs of letters without regard to case."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def batch() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.record_batch([pa.array([lang] * len(found)), pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], schema=schema)
            counts.clear()

        for b in batches:
            for text, lang in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                counts.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
            if sum(map(len, counts.values())) > CACHED_WORDS:
                yield from batch()
        yield from batch()

    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    return labelled.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame) -> LanguageModel:
    """The model of all documents (text, lang) with both values; it is bounded by WORD_SHARE and RUN_SHARE, not by the corpus."""
    counts = materialize(word_counts(docs))

    def frequent(of: DataFrame, by: list[str], share: float) -> DataFrame:
        totals = of.groupBy(*by).agg(F.sum("n").alias("total"))
        return of.join(F.broadcast(totals), by).where(F.col("n") >= share * F.col("total")).select("lang", "of", F.ln(F.col("n") / F.col("total")).alias("score"))

    marked = F.concat(F.lit(" "), "word", F.lit(" "))
    starts = F.sequence(F.lit(1), F.length(marked))
    runs = F.flatten(F.array(*[F.transform(starts, _run(marked, n)) for n in range(1, LONGEST_RUN + 1)]))
    run_counts = counts.select("lang", "n", F.explode(runs).alias("of")).groupBy("lang", "of").agg(F.sum("n").alias("n")).withColumn("length", F.length("of"))
    words = frequent(counts.withColumnRenamed("word", "of"), ["lang"], WORD_SHARE).toPandas()
    pieces = frequent(run_counts, ["lang", "length"], RUN_SHARE).toPandas()
    languages = sorted(set(words["lang"]))

    def table(rows) -> dict[str, list[float]]:
        found: dict[str, list[float]] = {}
        place = {lang: i for i, lang in enumerate(languages)}
        for lang, of, score in zip(rows["lang"], rows["of"], rows["score"], strict=True):
            found.setdefault(of, [UNKNOWN] * len(languages))[place[lang]] = score
        return found

    return LanguageModel(languages, table(words), table(pieces))


def _run(text, length: int):
    return lambda start: F.substring(text, start, F.lit(length))


class WordScores:
    """Score of each word under each language, kept for words met before."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self._place = {w: i for i, w in enumerate(self.model.words)}
        self._rows = list(self.model.words.values())
        self._table = np.array(self._rows, "float32").reshape(-1, len(self.model.languages))

    def _by_runs(self, word: str) -> list[float]:
        marked, runs = f" {word} ", self.model.runs
        found = []
        for i in range(len(marked)):
            for n in range(LONGEST_RUN, 0, -1):
                if scores := runs.get(marked[i:i + n]):
                    found.append(scores)
                    break
        return [sum(x) / len(found) for x in zip(*found, strict=True)] if found else [UNKNOWN] * len(self.model.languages)

    def of(self, words: list[str]) -> np.ndarray:
        """One row per word."""
        if len(self._place) > CACHED_WORDS + len(self.model.words):
            self._clear()
        for w in set(words) - self._place.keys():
            self._place[w] = len(self._rows)
            self._rows.append(self._by_runs(w))
        if len(self._rows) > len(self._table):
            self._table = np.concatenate([self._table, np.array(self._rows[len(self._table):], "float32")])
        return self._table[[self._place[w] for w in words]]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text; other columns are ignored).

    A null text, one without a letter, or any text under a model without
    languages is ``und`` with score 0. Ties go to the first language by name.
    Repeated rows get equal results; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        scores = WordScores(shared.value) if languages else None
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part, found = b.slice(at, 500), []
                split = [LETTERS.findall(t.lower()) if t else [] for t in part.column(1).to_pylist()]
                rows = scores.of([w for words in split for w in words]) if languages else None
                end = 0
                for words in split:
                    start, end = end, end + len(words)
                    if not words or not languages:
                        found.append((UNDETERMINED, 0.0))
                        continue
                    mean = rows[start:end].mean(axis=0, dtype="float64") * min(len(words), 5)
                    likely = np.exp(mean - mean.max())
                    best = int(likely.argmax())
                    found.append((languages[best], float(1 / likely.sum())))
                yield pa.record_batch([part.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
