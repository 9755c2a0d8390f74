"""Scores equal a word-by-word count, probabilities add up to 1, and held-out texts are likelier than by word frequencies."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from reelpulse.llm import language_model as lm


def made_up_texts(n, seed=3):
    """Texts of one of two invented languages each."""
    rng = random.Random(seed)
    parts = [["ba", "de", "ki", "lo"], ["ous", "chi", "aux", "ré"]]
    common = [["the", "of"], ["la", "des"]]
    def word(k):
        return rng.choice(common[k]) if rng.random() < 0.4 else "".join(rng.choice(parts[k]) for _ in range(rng.randint(1, 4)))
    return [" ".join(word(i % 2) for _ in range(rng.randint(5, 60))).capitalize() for i in range(n)]


@pytest.mark.parametrize("known_words", [200_000, 70])
def test_scores_equal_a_plain_count(spark, monkeypatch, known_words):
    monkeypatch.setattr(lm, "KNOWN_WORDS", known_words)
    texts = made_up_texts(300)
    rows = [(i, t, 5, "x") for i, t in enumerate(texts)]
    kind = "doc_id long, text string, n int, hash string"
    model = lm.learn(spark.createDataFrame([*rows[:200], (None, None, 5, "x")], kind))
    odd = [(900, None, 5, "x"), (901, " \t\n", 5, "x"), (None, "THE the of", 5, "x"), (902, "zzz " * 30_000, 5, "x")]
    asked = [*rows, rows[0], *odd]
    found = lm.score(spark.createDataFrame(asked, kind).repartition(5), model).collect()
    assert len(found) == len(asked)

    words = lambda t: [bytes(w) for w in lm.tokens((t or "").encode())]
    counts = Counter(w for t in [*texts[:200], None] for w in words(t))
    total = sum(counts.values())
    by_id = {r.doc_id: r for r in found}
    for doc_id, text, *_ in asked:
        own, r = words(text), by_id[doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(plain_score(own, model, counts), rel=1e-5)
    held_out = [by_id[i] for i in range(200, 300)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 100


def plain_score(words, model, counts):
    """The model's score of a text, word by word."""
    def of(word):
        k = model.words.known.get(word)
        return int(model.words.groups[k]) if k is not None else lm.group_of(word)
    members = Counter()
    for w, n in counts.items():
        members[of(w)] += n
    new, score, before = model.words.new_words(), 0.0, (0, 0)
    for w in words:
        c = of(w)
        inside = (1 - new[c]) * counts[w] / members[c] if w in counts else new[c]
        score += float(model.after[before[0] * lm.CLASSES + before[1], c]) + math.log10(inside)
        before = (before[1], c)
    return score


def test_probabilities_add_up(spark):
    model = lm.learn(spark.createDataFrame([(t,) for t in made_up_texts(100)], "text string"))
    assert np.allclose((10.0**model.after).sum(axis=1), 1, atol=1e-4)
    assert model.words.within[:, 0].sum() == model.words.n_tokens and (model.words.within >= 0).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = lm.learn(none)
    assert lm.score(none, model).count() == 0
    row = lm.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0


def test_each_step_gathers_only_what_the_model_expects(spark, monkeypatch):
    docs = spark.createDataFrame([(t,) for t in made_up_texts(50)], "text string")
    words = spark.sparkContext.broadcast(lm.learn_words(lm.word_counts(docs)))
    counts, gathered = lm.context_counts(docs, words), []
    frame = type(counts)
    gather = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda df: gathered.append(gather(df)) or gathered[-1])
    lm.learn_weights(counts)
    assert {len(s) for t in gathered for s in t["sums"].to_pylist()} == {8 * lm.CLASSES}
