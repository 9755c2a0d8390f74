"""The pipeline keeps clean documents once, and drops or cleans the others. All texts are made up."""

import random

import corpus_pipeline
from reelpulse.sources.store import fresh_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_in_turn(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    exam, clean = text(40), [text(100) for _ in range(8)]
    texts = [*clean, clean[0], clean[1] + " more", "too short", text(10) * 30, f"{text(100)} {exam}", f"{text(2000)} {exam} end", f"{text(60)} me@mail.example {text(60)}", None]
    folder = fresh_folder(spark, "test-tables")
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert sorted(found) == [*range(8), 13, 14]
    assert all(found[i].text == clean[i] for i in range(8)) and "<email>" in found[14].text
    assert exam not in found[13].text and found[13].text.endswith("  end") and found[13].n_chars == len(found[13].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(found)
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", None, None, 0)], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, folder).count() >= 0 and stage(spark, odd.limit(0), folder).count() == 0
