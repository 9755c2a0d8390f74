"""Packing keeps every token once, fills sequences and equals the tokenizer's own ids."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelpulse.llm import packing, token_rows, tokens

# Made-up texts with marks, accents, contractions, odd spaces and case pairs.
TEXTS = ["Don't stop, the café's OPEN!!   now ok", None, "", "a\x1fb ΑΣ İstanbul ²x <|endoftext|> x'S 12.5%", "word " * 9000,
         "''t re''re n't. (x)'s don't.", "é" * 5000, "Éaux ÑANDÚ straße ǅ ﬁn 中文 ключ ΟΔΟΣ Ārāja\u0301", "the the the", "the the the"]


@pytest.fixture(scope="module")
def truth():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers(truth):
    tokenizer = tokens.WordTokenizer(tokens.tokenizer_text())
    assert [np.frombuffer(x, "<u4").tolist() for x in tokenizer.encode([t and t.encode() for t in TEXTS])] == [truth(t) for t in TEXTS]


def test_ids_of_generated_texts(truth):
    tokenizer = tokens.WordTokenizer(tokens.tokenizer_text())

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.text(alphabet="ab'.,s \n\tÉé-12tΣ́", max_size=30), max_size=6))
    def check(texts):
        assert [np.frombuffer(x, "<u4").tolist() for x in tokenizer.encode([t.encode() for t in texts])] == [truth(t) for t in texts]

    check()


def test_pieces_rebuild_every_document(spark, truth):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "no id", 1)], "doc_id long, text string, length long").repartition(3)
    rows = packing.pack_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, t in [*enumerate(TEXTS), (None, "no id")]:
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == [*truth(t), 2] and {p.doc_tokens for p in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at and p.length == len(p.ids) // 4 > 0
            at += p.length
        assert at <= 4096


@given(st.lists(st.integers(1, 9000), max_size=60))
def test_harmonic_sequences_have_little_padding(lengths):
    packer = packing.HarmonicPacker(4096)
    sequences = [s for i, n in enumerate(lengths) for s in packer.add(i, n)] + list(packer.finish())
    sizes = [sum(p[2] for p in s) for s in sequences]
    assert sum(sizes) == sum(lengths) and max(sizes, default=0) <= 4096
    assert sum(4096 - n for n in sizes if n & (n - 1)) <= 0.04 * sum(lengths)


def test_best_fit_equals_a_plain_search():
    lengths = [random.Random(3).randint(1, 100) for _ in range(400)]
    free, plain = [], []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room = [f for f in free if f >= lengths[i]]
        k = free.index(min(room)) if room else len(free)
        if not room:
            free.append(100)
            plain.append(0)
        free[k] -= lengths[i]
        plain[k] += 1
    found = token_rows.best_fit_decreasing(lengths, 100)
    assert len(found) == len(plain) and all(sum(lengths[i] for i in s) <= 100 for s in found)
    assert sorted(i for s in found for i in s) == list(range(len(lengths)))


def test_token_rows_round_trip(spark, truth):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)
    parts = {}
    for r in token_rows.token_rows(docs).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == 4096 and r.cumulative_lengths[-1] == r.n_tokens and not ids[r.n_tokens:].any()
        for d, start, a, b in zip(r.doc_ids, r.starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            parts.setdefault(d, {})[start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in parts.items()} == {i: [*truth(t), 2] for i, t in enumerate(TEXTS)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty).count() == 0 and token_rows.token_rows(empty).count() == 0
