"""Personal-data spans equal the patterns read by Python; revealing terms come from the corpus. All data here is made up."""

import random
import re

from pyspark.sql import functions as F

from reelpulse.llm import private

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)) \
                    or kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            yield kind, *m.span()


def test_spans_equal_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", "a@b.co_x@c.de @ a@b 😀 q@w.e.r.t.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (202) 555-0100. +12 3", "é" * 50 + "x@y.zz",
             "a." * 9000 + "@b" + ".c" * 9000, "7" * 20000, "1.1.1.1 " * 2000]
    texts += ["".join(rng.choices(["a", "@", ".", "1", "23", "255", " ", "-", "+", "(", "4111111111111111", "é", "_", "x@y.zz"], k=40)) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    rows = df.select("doc_id", private.tagged(private.identifiers(F.col("text"))).alias("s")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.s] for r in rows} == {i: list(plain_spans(t)) for i, t in enumerate(texts)}


def test_terms_that_reveal_an_identifier(spark):
    rng = random.Random(4)
    filler = lambda: " ".join("".join(rng.choices("bcdfgh", k=4)) for _ in range(12))
    rows = [(i, f"{filler()}\nThe usual words\n{filler()}", i) for i in range(200)]
    rows += [(200 + i, f"{filler()}\nThe usual Zorblatt wrote from zed@mail.example\n{filler()}", i) for i in range(6)]
    rows += [(300, f"{filler()} zorblatt, again", 0), (None, None, None)]
    rows += [(400 + i, f"{rows[0][1]}\ncopied quixotic bob@mail.example\nnumber {i}", 0) for i in range(6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in private.sanitize(df.union(df.limit(1))).collect()}
    assert [s.value for s in found[203].spans] == ["zed@mail.example", "Zorblatt", "wrote", "from"]
    assert "usual" in found[203].sanitized and "Zorblatt" not in found[203].sanitized and "<email>" in found[203].sanitized
    assert "zorblatt" not in found[300].sanitized and found[300].sanitized.endswith(", again")
    assert "quixotic <email>" in found[402].sanitized
    assert found[5].sanitized == found[5].text and found[None].sanitized is None


def test_signatures_and_copies_do_not_hide_an_identifier(spark):
    rng = random.Random(6)
    filler = lambda: " ".join("".join(rng.choices("bcdfgh", k=4)) for _ in range(12))
    rows = [(i, filler()) for i in range(200)]
    rows += [(200 + i, f"{filler()}\nQuentin Zorblatt\n+1 202 555 0100") for i in range(8)]
    rows += [(300 + i, f"{filler()}\nfrom Plimsworth ann@mail.example") for i in range(8)]
    rows += [(400 + i, f"{rows[0][1]} vexillum\nfrom Plimsworth ann@mail.example") for i in range(40)]
    found = {r.doc_id: r.sanitized for r in private.sanitize(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zorblatt" not in found[i] and "<phone>" in found[i] for i in range(200, 208))
    assert all("Plimsworth" not in found[i] and "<email>" in found[i] for i in [*range(300, 308), *range(400, 440)])
    assert all("vexillum" in found[i] for i in range(400, 440))


def test_columns_with_any_name_stay(spark):
    df = spark.createDataFrame([(1, "from ann@mail.example", "x", 2, "y", 3)], "doc_id long, text string, revealing string, of_doc int, kind string, text_hash int")
    assert tuple(private.sanitize(df).drop("spans").first()) == (1, "from ann@mail.example", "x", 2, "y", 3, "from <email>")


def test_empty_table(spark):
    assert private.sanitize(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_with_common_words_are_counted_without_being_stored(spark, monkeypatch):
    stored, store = [], private.materialize
    monkeypatch.setattr(private, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    rng = random.Random(8)
    filler = lambda: " ".join("".join(rng.choices("bcdfgh", k=4)) for _ in range(12))
    rows = [(i, f"{filler()} usual words {filler()}") for i in range(400)]
    rows += [(400 + i, f"{filler()} usual words by Zorblatt, zed@mail.example {filler()}") for i in range(6)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.of_doc: {t.term: t.share for t in r.revealing} for r in private.revealing_terms(df.union(df).union(df)).collect()}
    assert set(found) == set(range(400, 406)) and found[400]["zorblatt"] == 1 and "usual" not in found[400]
    assert max(df.count() for df in stored) < 400
