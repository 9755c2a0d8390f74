"""Quality measures equal a plain count, and only lines shared by differing documents go."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reelpulse.llm import quality

SCHEMA = "doc_id long, text string, source string, n_words int"
W = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    """The five measures by plain loops."""
    text = text or ""
    w = W.findall(text)
    grams = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    hit = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if W.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def texts():
    rng = random.Random(5)
    yield from [None, "", " \n\t ", "a", "a b c d e f g h", "x " * 300, "é ü #$ <b>\n" * 12, "\n a\n a\na \n", "a\x1fb   c"]
    for n in (9, 20, 60, 200):
        yield " ".join(rng.choice("abc") for _ in range(n))
        block = " ".join(rng.choice("abcdefghij") for _ in range(15))
        yield f"{block}\n{block} and\n{block}"


def test_measures_equal_plain_counts(spark):
    rows = [(i, t, "s", 1) for i, t in enumerate(texts())]
    found = spark.createDataFrame(rows, SCHEMA).select("doc_id", quality.text_measures(F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in found} == {i: measures(t) for i, t, *_ in rows}


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(1)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    menu, copied = "Home  Films Series Search", [line(12) for _ in range(4)]
    rows = [(i, f"{line(15)}\n{menu}\n{line(15)}", "a", 0) for i in range(30)]
    rows += [(100 + i, "\n".join([*copied[:3], f"{copied[3]} {i}"]), "a", 0) for i in range(30)]
    rows += [(200 + i, f"{menu}\n{menu.upper()}\n{menu}\n{menu}\n{menu}\n{menu}\n{line(2)}", "a", 0) for i in range(5)]
    rows += [(300, f"{line(20)}\n{menu}", "b", 0), (301, f"{line(20)}\n{menu}", None, 0), (0, rows[0][1], "a", 0), (None, None, None, None)]
    return {(r.doc_id, r.source): r for r in quality.apply_rules(spark.createDataFrame(rows, SCHEMA).repartition(5), least_documents=20).collect()}, menu


def test_shared_lines_go_and_copies_stay(judged):
    rows, menu = judged
    assert len(rows) == 30 + 30 + 5 + 3
    for (doc_id, source), r in rows.items():
        if doc_id is None:
            assert not r.kept and r.n_words == 0
        elif doc_id < 100 and source == "a":
            assert r.kept and r.removed_words == 4 and menu not in r.cleaned and r.cleaned.count("\n") == 1
        elif doc_id >= 300 or doc_id < 200:
            assert r.kept and r.cleaned == r.text
        else:
            assert not r.kept


def test_several_shared_lines_go_and_copies_count_once(spark):
    rng = random.Random(3)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    menu, page, footer, few = [line(4) for _ in range(8)], [line(9) for _ in range(6)], line(6), line(5)
    rows = [(i, "\n".join([*menu, *(line(4) for _ in range(3))]), "menus", 0) for i in range(40)]
    rows += [(100 + i, f"{line(30)}\n{footer}", "copies", 0) for i in range(25)]
    rows += [(200 + i, "\n".join([*page, footer]), "copies", 0) for i in range(60)]
    rows += [(300 + i, f"{line(30)}\n{few}", "few", 0) for i in range(10)] + [(400 + i, "\n".join([*page, few]), "few", 0) for i in range(60)]
    rows += [(500 + i, f"{rows[i // 2][1]}", "twice", 0) for i in range(60)]
    found = {r.doc_id: r for r in quality.apply_rules(spark.createDataFrame(rows, SCHEMA).repartition(5), least_documents=20).collect()}
    assert all(found[i].removed_words == 32 and not found[i].kept for i in [*range(40), *range(500, 560)])
    assert all(found[i].removed_words == 6 and found[i].kept for i in [*range(100, 125), *range(200, 260)])
    assert all(found[i].removed_words == 0 and found[i].kept for i in [*range(300, 310), *range(400, 460)])


def test_different_pages_from_one_pool_of_lines_are_no_copies(spark):
    rng = random.Random(9)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    menu, pool = [line(2) for _ in range(5)], [line(8) for _ in range(200)]
    rows = [(i, "\n".join([*menu, *rng.sample(pool, 10)]), "s", "x", 1, None) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, of_doc string, removed int, rest string")
    found = quality.apply_rules(df, least_documents=100)
    assert found.columns[:6] == df.columns and found.where("removed_words = 10 and kept and of_doc = 'x'").count() == 600


def test_empty_table(spark):
    assert quality.apply_rules(spark.createDataFrame([], SCHEMA)).count() == 0
