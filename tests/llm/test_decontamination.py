"""Benchmark search equals a plain search for every window; the index equals a scan."""

import random

import numpy as np

from reelpulse.llm import decontamination as dc
from reelpulse.llm.fm_index import FMIndex


def test_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(3)
    for _ in range(40):
        symbols = np.append(rng.integers(0, 5, rng.integers(1, 300)), 0)
        index = FMIndex(symbols)
        phrases = rng.integers(1, 7, (30, int(rng.integers(1, 5))))
        for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
            plain = [i for i in range(len(symbols) - len(phrase) + 1) if (symbols[i:i + len(phrase)] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == plain


def plain(text, items):
    """Hit positions and item names by comparing every window."""
    words, hits, names = dc.WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), set(), set()
    for name, item in items:
        own = dc.WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in item or ""))
        n = min(13, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own and name is not None else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hits |= set(range(i, i + n))
                names.add(str(name))
    return len(words), sorted(hits), sorted(names)


def test_search_equals_plain_windows(spark, monkeypatch):
    rng = random.Random(7)
    text = lambda n, letters="abcdé": " ".join(rng.choice(letters) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 3, 5, 13, 14, 30, 60, 60, 0])] + [(None, text(2)), (20, None), (5, text(13)), (21, "Zwei-Wörter!")]
    items[0] = (0, "unique")
    docs = [text(rng.randint(0, 80), "abcdéxyz") for _ in range(60)] + [f"{text(9, 'xyz')}, {items[k][1].upper().replace('É', 'é')}. {text(9, 'xyz')}" for k in (3, 4, 5, 6, 7)]
    docs += [None, "", "zwei wörter", "x " * 50000 + items[5][1], docs[0], "UNIQUE"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {i: plain(t, items) for i, t in enumerate(docs)}
    assert {r.doc_id: (r.n_words, r.hits, r["items"]) for r in dc.find_benchmark(df, bench).collect()} == want
    monkeypatch.setattr(dc.benchmark_blocks, "__defaults__", (60,))
    assert {r.doc_id: (r.n_words, r.hits, r["items"]) for r in dc.find_benchmark(df, bench).collect()} == want


def test_removed_text():
    assert dc.without_words("One two, three four. Five!", [1, 2, 4]) == "One  four. !"
    assert dc.without_words("É a", [0, 1]) == ""


def test_empty_tables(spark):
    empty, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_benchmark(empty, none).count() == 0
    assert [(r.n_words, r.hits) for r in dc.find_benchmark(one, none).collect()] == [(2, [])]


def test_columns_with_any_name_stay(spark):
    item = " ".join("abcdefghijklm")
    kind = "rest int, doc_id long, text string, of_doc int, of_text string, cut int"
    docs = spark.createDataFrame([(1, 1, f"{'x ' * 300}{item}", 2, "t", 3), (1, 2, item, 2, "t", 3), (1, None, None, 2, "t", 3)], kind)
    found = dc.decontaminate(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert found.columns == docs.columns and sorted(map(tuple, found.collect()), key=str) == [(1, 1, "x " * 300, 2, "t", 3), (1, None, None, 2, "t", 3)]
