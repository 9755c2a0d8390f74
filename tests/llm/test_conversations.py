"""Repairs equal the best of all edit sequences, also where a conversation is cut into many pieces. All turns are made up."""

import hashlib
import random
import re

import pytest

from reelpulse.llm import conversations
from reelpulse.llm.conversations import repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, part string, codes int"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def made_up(n, seed=5):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.choice([1, 2, 5, 9, 14, 40])):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None] if rng.random() < 0.3 else [["user", "assistant"][turn % 2]])
            text = rng.choice(["Fine.", "Yes!", "Why?\n", "cut off", "", " \t", None, f"No {rng.randrange(99)}.", f"{turn} and so on."])
            rows.append((conv if conv else None, turn if rng.random() < 0.95 else None, role, text, "x", 1))
    return rows


def expected(rows):
    """The report of one conversation, by trying all edits."""
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows))
    seen, faults = set(), []
    for _, _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = [t[2] for t in turns]
    best = {"": (0, "", ()), "s": (6, "II", ("user:", "assistant:")), "u": (3, "I", ("assistant:",)), "a": (0, "", ())}
    for (_, _, role, text), fault in reversed(list(zip(turns, faults, strict=True))):
        more, own = 3 * (fault == "truncated"), {}
        for q in best:
            given = "assistant" if q == "u" else "user"
            ways = [(4, "D", q, ())]
            if fault in ("", "truncated"):
                ways.append((3 + more, "R", given[0], (f"{given}:{text}",)))
                if (q, role[:1]) in AFTER:
                    ways.append((more, "K", role[:1], (f"{role}:{text}",)))
            own[q] = min((c + best[to][0], name + best[to][1], lines + best[to][2]) for c, name, to, lines in ways)
        for _ in range(4):  # insertions before this turn
            for q in own:
                given = "assistant" if q == "u" else "user"
                cost, edits, lines = own[given[0]]
                own[q] = min(own[q], (cost + 3, "I" + edits, (f"{given}:", *lines)))
        best = own
    cost, audit, lines = best[""]
    numbers = [t for _, t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(x[:1] + y[:1] not in ("su", "ua", "au") for x, y in zip(roles, roles[1:], strict=False))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("piece", [4096, 3])
def test_equals_the_best_of_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece)
    rows = made_up(120)
    rows += rows[::11]
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    conversations_of = {}
    for r in rows:
        conversations_of.setdefault(r[0], []).append(r)
    assert found.keys() == conversations_of.keys()
    for conv, own in conversations_of.items():
        assert found[conv] == expected(own), conv


def test_repaired_roles_follow_the_rule(spark):
    rows = repair(spark.createDataFrame(made_up(60, 8), SCHEMA)).orderBy("conv_id", "part", "piece").collect()
    initials = {}
    for r in rows:
        initials[r.conv_id] = initials.get(r.conv_id, "") + "".join(x[0] for x in r.roles)
    assert all(re.fullmatch("(s?(ua)+)?", x) for x in initials.values())
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation_and_text(spark):
    rows = [(7, k, ["user", "assistant"][k % 2], f"Turn {k}.", "x", 1) for k in range(30_000)] + [(8, 0, "user", "word " * 200_000 + ".", "x", 1)]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[7].cost, set(found[7].audit), len(found[7].audit), found[8].audit) == (0, {"K"}, 30_000, "KI")
