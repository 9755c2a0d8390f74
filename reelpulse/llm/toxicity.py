"""Toxicity by multiple-instance learning: documents carry the labels, sentences carry the toxicity.

A document is toxic if at least one of its sentences is. Each sentence gets a
probability from its words, and a noisy-or joins them: the document's score is
the chance that not all of its sentences are harmless. Fitting this score to
document labels teaches the sentence scores, which then point out the
offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents used for fitting, and features chosen by counts over all labelled documents.
MAX_TRAINING_DOCUMENTS = 30_000
MAX_FEATURES = 20_000
LEAST_TOXIC_DOCUMENTS = 5
# Word beginnings of these lengths are features too: many languages vary a word's end.
BEGINNINGS = (4, 5)
SENTENCE = re.compile(r"[^.!?\n]+")
LETTERS = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 1_000_000


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[str, float]


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


def feature_counts(labelled: DataFrame) -> DataFrame:
    """feature, toxic, clean: the number of documents with each feature by label, over all rows (text, toxic)."""
    schema = pa.schema([("feature", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By label, and by the length of a word's beginning; 0 stands for whole words.
        counts = {k: {n: Counter() for n in (0, *BEGINNINGS)} for k in (0, 1)}

        def batch() -> Iterator[pa.RecordBatch]:
            for n in (0, *BEGINNINGS):
                toxic, clean = counts[1][n], counts[0][n]
                names = list(toxic.keys() | clean.keys())
                yield pa.record_batch([pa.array([f"{x}*" for x in names] if n else names, pa.string()),
                                       pa.array([toxic[x] for x in names], pa.int64()), pa.array([clean[x] for x in names], pa.int64())], schema=schema)
                toxic.clear()
                clean.clear()

        for b in batches:
            for text, toxic in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                words, own = set(LETTERS.findall((text or "").lower())), counts[int(toxic)]
                own[0].update(words)
                for n in BEGINNINGS:
                    own[n].update({w[:n] for w in words if len(w) >= n})
            if sum(len(c) for own in counts.values() for c in own.values()) > CACHED_WORDS:
                yield from batch()
        yield from batch()

    return labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit(docs: list[tuple[int, list[list[int]]]], n_features: int, rounds: int = 400, rate: float = 0.1, penalty: float = 1e-4) -> tuple[float, np.ndarray]:
    """Bias and weights that maximise the likelihood of the labels; ``docs`` has (label, feature numbers of each sentence)."""
    label = np.array([y for y, _ in docs], float)
    owner = np.array([d for d, (_, sentences) in enumerate(docs) for _ in sentences], int)
    lengths = np.array([len(s) for _, sentences in docs for s in sentences], int)
    feature = np.array([f for _, sentences in docs for s in sentences for f in s], int)
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    theta = np.zeros(n_features + 1)
    theta[-1] = -5.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        z = theta[-1] + np.bincount(sentence, theta[feature], len(lengths))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        harmless = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(docs))
        toxic = np.maximum(-np.expm1(harmless), 1e-9)
        pull = p * np.where(label == 1, -(1 - toxic) / toxic, 1.0)[owner]
        gradient = np.append(np.bincount(feature, pull[sentence], n_features), pull.sum()) / len(docs)
        gradient[:-1] += penalty * theta[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return float(theta[-1]), theta[:-1]


def learn(labelled: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model from ``labelled`` (doc_id, text, toxic 0 or 1); rows without a label are left out.

    Features are chosen by their counts over all rows. The weights are fitted on
    at most ``max_documents`` rows, taken in the order of a hash of their id.
    """
    labelled = labelled.where("toxic is not null").select("doc_id", "text", "toxic")
    size = labelled.groupBy().agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not size["toxic"]:
        return ToxicityModel(-30.0, {})
    odds = F.ln((F.col("toxic") + 0.5) / size["toxic"]) - F.ln((F.col("clean") + 0.5) / (size["n"] - size["toxic"] + 1))
    chosen = (feature_counts(labelled).where((F.col("toxic") >= LEAST_TOXIC_DOCUMENTS) & (odds > 1)).orderBy((odds * F.sqrt("toxic")).desc(), "feature")
              .limit(MAX_FEATURES).select("feature"))
    names = [r.feature for r in chosen.collect()]
    place = {name: i for i, name in enumerate(names)}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document as its label and the chosen features of each sentence."""
        known: dict[str, list[int]] = {}
        for b in batches:
            rows = []
            for text in b.column(1).to_pylist():
                sentences = SENTENCE.findall(text.lower()) if text else []
                words = [LETTERS.findall(s) for s in sentences or [""]]
                known |= {w: [place[f] for f in features(w) if f in place] for own in words for w in own if w not in known}
                rows.append([sorted({f for w in own for f in known[w]}) for own in words])
            yield pa.record_batch([b.column(0), b.column(2), pa.array(rows, pa.list_(pa.list_(pa.int32())))], names=["toxic", "order", "sentences"])

    # The ids are chosen first, so that no other text is moved. The last limit matters only if ids repeat.
    ids = labelled.select(F.col("doc_id").alias("of_doc")).distinct().orderBy(F.xxhash64("of_doc"), "of_doc").limit(max_documents)
    sample = labelled.join(F.broadcast(ids), F.col("doc_id").eqNullSafe(F.col("of_doc")), "left_semi").select(F.col("toxic").cast("int"), "text", F.xxhash64("doc_id"))
    sample = sample.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    rows = sample.mapInArrow(reduce, "toxic int, order long, sentences array<array<int>>").orderBy("order").limit(max_documents).toArrow()
    bias, weights = fit(list(zip(rows["toxic"].to_pylist(), rows["sentences"].to_pylist(), strict=True)), len(names))
    return ToxicityModel(bias, {n: float(w) for n, w in zip(names, weights, strict=True) if w})


class SentenceScores:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self._known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        return sum(self.model.weights.get(f, 0.0) for f in features(word))

    def of(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and start, end (code points) and score of each sentence that is likelier toxic than not."""
        known, harmless, offending = self._known, 0.0, []
        if len(known) > CACHED_WORDS:
            known.clear()
        empty = float(np.log1p(np.exp(self.model.bias)))
        for m in SENTENCE.finditer(text or " "):
            weight = 0.0
            for w in LETTERS.findall(m[0].lower()):
                if (x := known.get(w)) is None:
                    x = known[w] = self._weight(w)
                weight += x
            if weight:
                z = min(self.model.bias + weight, 30.0)
                harmless -= float(np.log1p(np.exp(z)))
                if z >= 0:
                    offending.append((*m.span(), float(1 / (1 + np.exp(-z)))))
            else:
                harmless -= empty
        return float(-np.expm1(harmless)), offending


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and the offending sentences (start, end, score) of every row of ``docs`` (doc_id, text; other columns are ignored).

    Null and empty texts score as one harmless sentence. Repeated rows get equal
    results; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = SentenceScores(shared.value)
        for b in batches:
            found = [scores.of(t) for t in b.column(1).to_pylist()]
            offending = [[{"start": s, "end": e, "score": p} for s, e, p in f[1]] for f in found]
            yield pa.record_batch([b.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array(offending, spans)], names=["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, score double, offending array<struct<start:int,end:int,score:double>>")
