"""Language and toxicity models predict held-out documents, which are made up here, and read odd rows."""

import random

from reelpulse.llm import language, toxicity


def sentence(rng, parts, n=8):
    return " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(n)).capitalize() + "."


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ba", "de", "ki", "lo"], "bb": ["é", "ou", "ki", "che"], "cc": ["щи", "ба", "ро", "ки"]}
    rows = [(i, sentence(rng, parts[k]), k) for i, k in enumerate(list(parts) * 60)]
    model = language.learn(spark.createDataFrame([*rows[:90], (None, None, "aa"), (1, "x", None)], "doc_id long, text string, lang string"))
    odd = [(1000, None, None), (1001, "12 !?", None), (1002, "", "aa"), (None, "bade kilo", None), (1003, "BADE " * 20000, None)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows[90:] + odd, "doc_id long, text string, lang string"), model).collect()}
    assert sum(found[i].lang_pred == k for i, _, k in rows[90:]) >= 0.95 * 90
    assert [found[i].lang_pred for i in (1000, 1001, 1002, None, 1003)] == ["und", "und", "und", "aa", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    none = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert language.identify(spark.createDataFrame([(1, "a")], "doc_id long, text string"), none).first().lang_pred == "und"


def test_toxic_sentences_are_located(spark):
    rng = random.Random(2)
    parts, insults = ["ba", "de", "ki", "lo", "mu"], ["Grumblor", "snarfitz"]
    def text(toxic):
        sentences = [sentence(rng, parts) for _ in range(rng.randint(1, 9))]
        if toxic:
            sentences.insert(rng.randrange(len(sentences) + 1), f"You {rng.choice(insults)}{rng.choice(['', 'en', 'a'])} {rng.choice(parts)}.")
        return " ".join(sentences)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    model = toxicity.learn(spark.createDataFrame([*rows[:400], (9999, None, 0), (9998, "a", None)], "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([*[r[:2] for r in rows[400:]], (1000, None), (None, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert sum((found[i].score >= 0.5) == bool(t) for i, _, t in rows[400:]) >= 0.97 * 200
    hit = [r for i, r in found.items() if i and i % 5 == 0 and i < 1000 and r.offending]
    assert all("ou " in rows[r.doc_id][1][s.start:s.end] for r in hit for s in r.offending) and len(hit) > 30
    assert found[1000].score < 0.5 and found[None].score < 0.5
    assert toxicity.score(docs.limit(0), toxicity.learn(spark.createDataFrame([], "doc_id long, text string, toxic int"))).count() == 0
