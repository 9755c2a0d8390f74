"""Repeated text equals that of a plain search, and suffix arrays equal sorted suffixes."""

import hashlib
import random

import numpy as np
import pytest

from reelpulse.llm import repeated_text as rt
from reelpulse.llm import suffix_array as sa


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(5)
    for n in [1, 2, 3, 5, *rng.integers(1, 400, 150)]:
        symbols = np.append(rng.integers(1, rng.integers(2, 6), n), 0)
        text = bytes(symbols.astype("u1"))
        assert sa.suffix_array(symbols).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    run = np.append(np.ones(3000, int), 0)
    assert sa.suffix_array(run).tolist() == list(range(3000, -1, -1))


def plain(rows):
    """Covered bytes by a table of all 400-byte strings."""
    seen = {}
    for k, (_, text) in enumerate(rows):
        data = (text or "").encode()
        for i in range(len(data) - 399):
            seen.setdefault(data[i:i + 400], []).append((k, i))
    covered = [bytearray(len((t or "").encode())) for _, t in rows]
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                covered[k][i:i + 400] = b"\1" * 400
    out = {}
    for (doc_id, text), c in zip(rows, covered):
        data = (text or "").encode()
        kept = bytes(x for x, hit in zip(data, c) if not hit)
        spans = sum(1 for i, hit in enumerate(c) if hit and (i == 0 or not c[i - 1]))
        out[doc_id] = (len(data), sum(c), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize(("most", "chunk"), [(3000, 2_000_000), (1, 1500)])
def test_removed_text_equals_plain_search(spark, monkeypatch, most, chunk):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    shared = [text(n) for n in (300, 390, 400, 420, 700, 1500)]
    docs = [None, "", "a" * 399, "a" * 402, "ab" * 2000, text(500), shared[4] * 3]
    for _ in range(60):
        docs.append(text(rng.randint(0, 400)) + "".join(rng.choice(shared)[rng.randint(0, 30):] + text(rng.randint(0, 60)) for _ in range(rng.randint(0, 3))) + text(rng.randint(0, 300)))
    docs += [docs[-1], docs[-1]]
    rows = list(enumerate(docs))
    monkeypatch.setattr(rt, "MOST_SEGMENTS", most)
    monkeypatch.setattr(rt, "CHUNK", chunk)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rt.remove_repeated_text(df).collect()}
    assert found == plain(rows)


def test_empty_table(spark):
    assert rt.remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
