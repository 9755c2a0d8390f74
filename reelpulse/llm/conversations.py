"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong role.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. The cheapest edits that lead there are a shortest path through
a lattice of turns and states. An auction finds it: every place has a price, a
path grows along the cheapest way on and shrinks where that costs more than its
price, which then rises. In the end the arcs that cost just the difference of
two prices are the cheapest edits, and the first of them by name is taken.

Turns are dealt out by conversation and turn, so a huge conversation is repaired
in pieces by many tasks. Of each piece only the costs between its first and last
state travel on, to find the states in which the pieces meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.columns import SPACES
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.sources.store import materialize

# Turns and bytes of text in one piece of a conversation.
PIECE_TURNS, PIECE_BYTES = 4096, 8_000_000
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
# States: before any turn, and after a system, user or assistant turn; the role that an edit can give to the next turn in each.
STATES = range(4)
GIVEN = ["user", "user", "assistant", "user"]
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# States that can still be reached from each one.
REACHED = [{0, 1, 2, 3}, {1, 2, 3}, {2, 3}, {2, 3}]
# What is missing at a conversation's end in each state, as edits and as their cost.
ENDINGS = ["", "II", "I", ""]
AT_END = tuple(INSERT * len(e) for e in ENDINGS)
NEVER = 10**9


def ways_on(code: str) -> list[list[tuple[str, int, int, int]]]:
    """For each state, the edits at a turn by name, each with its cost, the turns it uses up and the next state.

    ``code`` is s, u, a or o (another role), in capitals if the turn is cut off, or x if it has to go.
    """
    found, more = [], CUT_OFF * code.isupper()
    for q in STATES:
        to = NEXT[q, GIVEN[q][0]]
        ways = [("D", DELETE, 1, q), ("I", INSERT, 0, to)]
        if (q, code.lower()) in NEXT:
            ways.append(("K", KEEP + more, 1, NEXT[q, code.lower()]))
        if code != "x":
            ways.append(("R", REROLE + more, 1, to))
        found.append(ways)
    return found


WAYS = {code: ways_on(code) for code in "suaoSUAOx"}


def auction_prices(codes: str, after: tuple[int, ...]) -> list[list[int]]:
    """The cost from each turn and state to the end of ``codes``, where ``after`` has the cost of all that follows; NEVER closes a state.

    Paths start in all states of the last turn, then of the one before it, and so
    on, and end where a later turn begins, whose prices are final.
    """
    alive = [q for q in STATES if any(after[e] < NEVER for e in REACHED[q])]
    beyond, prices = list(after), [list(after)]
    for code in reversed(codes):
        own = [0 if q in alive else NEVER for q in STATES]
        for start in alive:
            path = [start]
            while True:
                q = path[-1]
                best, used, to = min((cost + (beyond if used else own)[to], used, to) for _, cost, used, to in WAYS[code][q])
                if own[q] < best:
                    own[q] = best
                    if len(path) > 1:
                        path.pop()
                elif used:
                    break
                else:
                    path.append(to)
        prices.append(own)
        beyond = own
    return prices[::-1]


@lru_cache(4096)
def cheapest_edits(codes: str, after: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The names of the cheapest edits from ``state`` on (the first by name of equally cheap ones), their cost and the last state."""
    prices, row, edits, total = auction_prices(codes, after), 0, [], 0
    while row < len(codes):
        name, cost, used, to = next(w for w in WAYS[codes[row]][state] if w[1] + prices[row + w[2]][w[3]] == prices[row][state])
        edits.append(name)
        total, row, state = total + cost, row + used, to
    return "".join(edits), total, state


@lru_cache(4096)
def crossing_costs(codes: str) -> tuple[int, ...]:
    """The cost of the cheapest way through a piece from each state to each state, row by row."""
    to = [auction_prices(codes, tuple(0 if q == e else NEVER for q in STATES))[0] for e in STATES]
    return tuple(min(to[e][q], NEVER) for q in STATES for e in STATES)


def pieces(turns: DataFrame) -> DataFrame:
    """Turns in order, in pieces: conv_id, part and piece (their order), codes, the faults' numbers, roles and texts."""
    text = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    keyed = text.withColumn("key", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = keyed.groupBy(F.col("conv_id").alias("of_conv"), F.col("key").alias("of_key")).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    same = F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("key") == F.col("of_key"))
    marked = keyed.join(broadcast_if_small(again, pin=True), same, "left").select("conv_id", "turn", "role", "text", F.coalesce(place > F.col("first"), F.lit(False)).alias("repeated"))
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = marked.repartitionByRange(n, "conv_id", "turn", F.substring("role", 1, 64), F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("piece", pa.int64()), ("codes", pa.string()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                      ("truncated", pa.int64()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece, size, before = TaskContext.get().partitionId(), 0, 0, None
        codes, faults, roles, texts = [], [0, 0, 0], [], []

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([v], f.type) for v, f in zip([before[0], part, piece, "".join(codes), *faults, roles, texts], kind, strict=True)], schema=kind)

        for b in batches:
            for *turn, repeated in zip(*(c.to_pylist() for c in b.columns), strict=True):
                conv, _, role, text = turn
                if codes and (conv != before[0] or len(codes) >= PIECE_TURNS or size > PIECE_BYTES):
                    yield row()
                    piece, size = piece + 1, 0
                    codes, faults, roles, texts = [], [0, 0, 0], [], []
                words = text.strip(SPACES)
                blank, twice = not words, repeated or turn == before
                cut_off = not blank and not twice and words[-1] not in ".!?"
                initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
                codes.append("x" if blank or twice else initial.upper() if cut_off else initial)
                faults = [faults[0] + blank, faults[1] + (twice and not blank), faults[2] + cut_off]
                roles.append(role)
                texts.append(text)
                size, before = size + len(text), turn
        if codes:
            yield row()

    return materialize(dealt.mapInArrow(cut, "conv_id long, part int, piece long, codes string, blank long, duplicate long, truncated long, roles array<string>, texts array<string>"))


def meeting_states(cut: DataFrame) -> DataFrame:
    """For the pieces of conversations with several: their first state, the cost of what follows each last state, whether the conversation ends there, and the role before."""
    order = ["conv_id", "part", "piece"]
    several = cut.select(*order, "codes", F.element_at("roles", -1).alias("role"), F.count("*").over(Window.partitionBy("conv_id")).alias("n")).where("n > 1").drop("n")

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("costs", pa.array([crossing_costs(c) for c in b.column("codes").to_pylist()], pa.list_(pa.int64())))

    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, after = (), AT_END
        for b in batches:
            found, ends = [], []
            for own, costs in zip(b.column("conv_id").to_pylist(), b.column("costs").to_pylist(), strict=True):
                ends.append(conv != (own,))
                conv, after = (own,), AT_END if ends[-1] else after
                found.append([v - min(after) for v in after])
                after = tuple(min(costs[4 * q + e] + found[-1][e] for e in STATES) for q in STATES)
            yield b.drop_columns(["costs"]).append_column("after", pa.array(found, pa.list_(pa.int64()))).append_column("ends", pa.array(ends, pa.bool_()))

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            last = [[cheapest_edits(c, tuple(a), q)[2] for q in STATES] for c, a in zip(b.column("codes").to_pylist(), b.column("after").to_pylist(), strict=True)]
            yield b.drop_columns(["codes"]).append_column("last", pa.array(last, pa.list_(pa.int32())))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, prior = (), 0, None
        for b in batches:
            found = []
            for own, last, role in zip(b.column("conv_id").to_pylist(), b.column("last").to_pylist(), b.column("role").to_pylist(), strict=True):
                if conv != (own,):
                    conv, state, prior = (own,), 0, None
                found.append((state, prior))
                state, prior = last[state], role
            states, priors = zip(*found, strict=True) if found else ([], [])
            yield pa.record_batch([b.column("part"), b.column("piece"), pa.array(states, pa.int32()), b.column("after"), b.column("ends"), pa.array(priors, pa.string())], names=["of_part", "of_piece", "state", "after", "ends", "prior"])

    kind = "conv_id long, part int, piece long, codes string, role string"
    crossed = several.repartition(*order).mapInArrow(cross, f"{kind}, costs array<long>")
    followed = crossed.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"), F.desc("piece")).mapInArrow(backward, f"{kind}, after array<long>, ends boolean")
    left = followed.repartition(*order).mapInArrow(leave, "conv_id long, part int, piece long, role string, after array<long>, ends boolean, last array<int>")
    return left.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(forward, "of_part int, of_piece long, state int, after array<long>, ends boolean, prior string")


def edited(edits: str, state: int, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    """Roles and texts after ``edits``."""
    row, new_roles, new_texts = 0, [], []
    for name in edits:
        if name != "D":
            new_roles.append(roles[row] if name == "K" else GIVEN[state])
            new_texts.append("" if name == "I" else texts[row])
            state = NEXT[state, new_roles[-1][:1]]
        row += name != "I"
    return new_roles, new_texts


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns of each conversation in ``turns`` (conv_id, turn, role, text; other columns are ignored), with what was done.

    Returns conv_id, part and piece, which order the pieces of a conversation, most
    of which have one; blank, duplicate, truncated and illegal (numbers of such turns
    and of neighbours whose roles can't follow each other), edits (K keeps a turn, R
    gives it another role, D deletes it, I inserts an empty one), cost, and roles and
    texts after the repair. Turns come in the order of ``turn``, nulls first, then by
    role and text. A null role or text counts as one space, a null conv_id as one
    more conversation. An empty table gives no rows.
    """
    cut = pieces(turns)
    places = broadcast_if_small(meeting_states(cut), pin=True)
    joined = cut.join(places, (F.col("part") == F.col("of_part")) & (F.col("piece") == F.col("of_piece")), "left")
    names = ["conv_id", "part", "piece", "blank", "duplicate", "truncated"]
    lists = pa.list_(pa.string())

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for codes, roles, texts, state, after, ends, prior in zip(*(b.column(c).to_pylist() for c in ("codes", "roles", "texts", "state", "after", "ends", "prior")), strict=True):
                state, initials = state or 0, [r[:1] for r in ([prior] if prior is not None else []) + roles]
                edits, cost, last = cheapest_edits(codes, tuple(after or AT_END), state)
                if ends is not False:
                    edits, cost = edits + ENDINGS[last], cost + AT_END[last]
                illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:], strict=False))
                rows.append((illegal, edits, cost, *edited(edits, state, roles, texts)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([*(b.column(c) for c in names), *map(pa.array, columns, [pa.int64(), pa.string(), pa.int64(), lists, lists])], names=[*names, "illegal", "edits", "cost", "roles", "texts"])

    kind = "conv_id long, part int, piece long, blank long, duplicate long, truncated long, illegal long, edits string, cost long, roles array<string>, texts array<string>"
    return joined.select(*names, "codes", "roles", "texts", "state", "after", "ends", "prior").mapInArrow(mend, kind)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``turns``, which is read as by ``repair``.

    Returns conv_id, gaps (numbers missing between its first and last turn), blank,
    duplicate, truncated, illegal, cost, audit (all edits) and repaired_sha256, a
    hash of the repaired turns as lines of role:text.
    """
    sums = ["blank", "duplicate", "truncated", "illegal", "cost"]
    kind = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in sums), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, counts, audit, digest = (), [], [], None

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([v], f.type) for v, f in zip([*conv, *counts, "".join(audit), digest.hexdigest()], kind, strict=True)], schema=kind)

        for b in batches:
            for own, edits, roles, texts, *more in zip(*(b.column(c).to_pylist() for c in ("conv_id", "edits", "roles", "texts", *sums)), strict=True):
                if conv != (own,):
                    if conv:
                        yield row()
                    conv, counts, audit, digest, lines = (own,), [0] * len(sums), [], hashlib.sha256(), 0
                for role, text in zip(roles, texts, strict=True):
                    digest.update(f"{chr(10) * bool(lines)}{role}:{text}".encode())
                    lines += 1
                counts = [x + y for x, y in zip(counts, more, strict=True)]
                audit.append(edits)
        if conv:
            yield row()

    in_order = repair(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    found = in_order.mapInArrow(fold, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    turn = F.col("turn").cast("long")
    gaps = turns.groupBy(F.col("conv_id").cast("long").alias("of_conv")).agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"))
    return found.join(gaps, F.col("conv_id").eqNullSafe(F.col("of_conv"))).select("conv_id", "gaps", *sums[:-1], "cost", "audit", "repaired_sha256")
