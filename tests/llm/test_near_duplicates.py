"""Groups of near duplicates equal those of a comparison of all pairs."""

import random
import re

from reelpulse.llm import near_duplicates as nd
from reelpulse.operators.components import connected_components


def plain_groups(rows, k=4, percent=80):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up(rng, families=12, copies=12):
    """Families of edited copies whose similarities lie around the limit, beside unrelated texts."""
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    texts = [None, "", " \n", "One", "one", "one two", "x\x1fy É", "x\x1fy é", "a b c d", "A  b\tC d"]
    for _ in range(families):
        base = [word() for _ in range(rng.choice([6, 60, 150]))]
        for c in range(copies):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 18))):
                edited[rng.randrange(len(edited))] = word()
            texts.append(" ".join(edited))
    texts += [" ".join(word() for _ in range(80)) for _ in range(40)] + [" ".join(word() for _ in range(30000))] * 2
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = made_up(random.Random(11))
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, kept int").repartition(4)
    want = plain_groups(rows)
    for block in (nd.BLOCK, 5):
        monkeypatch.setattr(nd, "BLOCK", block)
        found = nd.near_duplicates(df, shingle=4).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (3, "a b c"), (None, None), (4, None)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (3, 1, False), (4, 4, True)]
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)] + [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(150)]
    group = {x: x for link in links for x in link}
    for _ in range(400):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: g for x, g in group.items() if any(x in link and link[0] != link[1] for link in links)}
    assert len({r.node for r in found}) == len(found)


def test_pairs_among_very_similar_pages(spark):
    """Made-up pages draw most of their lines from one small pool; a few have an edited copy."""
    rng = random.Random(11)
    pool = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(12)) for _ in range(36)]
    rows = [(i, "\n".join(rng.sample(pool, 20))) for i in range(3000)]
    rows += [(3000 + i, f"{rows[i][1][:-40]} edited") for i in range(100)]
    found = {r.doc_id: r.component_id for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()}
    assert found == {i: i % 3000 for i in range(3100)}
