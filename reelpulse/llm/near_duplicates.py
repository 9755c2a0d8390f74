"""Near-duplicate documents by an LSH forest over MinHash signatures.

Signatures are sorted in several orders. Documents next to each other there
share the longest prefixes, however dense their region is, and become
neighbours if their signatures are alike. Neighbours form regions; inside a
region, all links are found on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.components import connected_components
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.sources.store import materialize

SHINGLE, PERCENT = 5, 80
# Hashes in a signature; orders of the forest, each with its own first PREFIX hashes, and hashes after them that are sorted by.
HASHES, ORDERS, PREFIX, DEPTH = 128, 20, 3, 20
# Documents at 80 % similarity share a prefix in an order with probability 0.51, so all 20 orders miss such a pair once in 1.7 million times.
NEIGHBOURS = 3
# Share of equal hashes that makes neighbours. 80 % similar sets fall below it once in 50,000 times; 40 % similar ones, which fill
# sources whose pages share most lines, reach it once in a hundred million times and so don't grow together.
ALIKE = 0.65
# Different documents that a task compares at once; larger regions are compared in pairs of blocks.
BLOCK = 10_000

FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value as a random-looking one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


BYTES, FACTORS = constants(256, 1), constants(HASHES, 2)


def shingle_sets(texts: list[bytes | None], shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text with a word has one shingle."""
    data = np.frombuffer(b" ".join([*(t or b"" for t in texts), b""]).translate(FOLD), np.uint8)
    limits = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    place = np.flatnonzero(~SPACE[data])
    if not len(place):
        return [np.array([], np.uint64) for _ in texts]
    first = np.flatnonzero(np.diff(place, prepend=-2) > 1)
    within = place - np.repeat(place[first], np.diff(np.append(first, len(place))))
    words = mixed(np.add.reduceat(BYTES[data[place]] * constants(int(within.max()) + 1, 3)[within], first))
    ends = np.searchsorted(place[first], limits)
    order = constants(shingle, 4)
    runs = sum(words[k:len(words) - shingle + 1 + k] * order[k] for k in range(shingle)) if len(words) >= shingle else words[:0]
    runs = mixed(runs)
    found = []
    for a, b in zip(ends, ends[1:], strict=False):
        few = mixed((words[a:b] * order[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if a < b < a + shingle else None
        found.append(few if few is not None else np.unique(runs[a:b - shingle + 1]) if b > a else words[:0])
    return found


def signature(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:, None] * FACTORS).min(axis=0) >> np.uint64(32)


def document_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, two checksums of the shingle set and its signature (32-bit values), one row per row of ``docs``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key", pa.int64()), ("other", pa.int64()), ("signature", pa.binary())])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 200):
                part = b.slice(at, 200)
                found = shingle_sets(part.column(1).cast(pa.binary()).to_pylist(), shingle)
                sums = np.array([(s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)) for s in found], np.uint64).view(np.int64)
                signed = [signature(s).astype("<u4").tobytes() if len(s) else None for s in found]
                yield pa.record_batch([part.column(0), pa.array(map(len, found), pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(signed, pa.binary())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, n_shingles long, key long, other long, signature binary")


def sorted_orders(documents: DataFrame) -> DataFrame:
    """Each document (node, signature) in each order: prefix (hash), a byte of each hash that follows, and one of every hash."""
    schema = pa.schema([("prefix", pa.int64()), ("rest", pa.binary()), ("node", pa.int64()), ("bytes", pa.binary())])

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 2000):
                part = b.slice(at, 2000)
                values = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u4").reshape(-1, HASHES)
                short = [bytes(r) for r in (values & 0xFF).astype("u1")]
                for k in range(ORDERS):
                    turned = np.roll(values, -PREFIX * k, axis=1)
                    prefix = mixed((turned[:, :PREFIX].astype(np.uint64) * constants(PREFIX, 5)).sum(axis=1) + np.uint64(k))
                    rest = [r.tobytes() for r in (turned[:, PREFIX:PREFIX + DEPTH] & 0xFF).astype("u1")]
                    yield pa.record_batch([pa.array(prefix.view(np.int64)), pa.array(rest, pa.binary()), part.column(0), pa.array(short, pa.binary())], schema=schema)

    return documents.select("node", "signature").mapInArrow(orders, "prefix long, rest binary, node long, bytes binary")


class Forest:
    """Groups that grow as their members are joined; a group is named by its smallest member."""

    def __init__(self) -> None:
        self._up: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self._up.get(x, x)) != x:
            self._up[x] = x = self._up.get(up, up)
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self._up[max(a, b)] = min(a, b)
        self._up.setdefault(min(a, b), min(a, b))

    def links(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array(self._up.keys(), pa.int64()), pa.array([self.root(x) for x in list(self._up)], pa.int64())], names=["a", "b"])


def neighbour_links(documents: DataFrame) -> DataFrame:
    """Links (a, b) that join each document with those next to it in some order, if their signatures are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, carried = Forest(), None
        for b in batches:
            rows = pa.Table.from_batches([*([carried] if carried else []), b]).combine_chunks().to_batches()[0]
            carried = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
            prefix, node = (np.asarray(rows.column(k)) for k in (0, 2))
            values = np.frombuffer(b"".join(rows.column(3).to_pylist()), "u1").reshape(-1, HASHES)
            for k in range(1, NEIGHBOURS + 1):
                same = np.flatnonzero(prefix[k:] == prefix[:-k])
                same = same[(values[same] == values[same + k]).mean(axis=1) >= ALIKE]
                for x, y in zip(node[same].tolist(), node[same + k].tolist(), strict=True):
                    groups.join(x, y)
        yield groups.links()

    return sorted_orders(documents).repartition("prefix").sortWithinPartitions("prefix", "rest").mapInArrow(compare, "a long, b long")


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of set numbers that connect all sets with links between them; a link is a similarity of ``percent`` or more.

    A set is compared with all others through an index from hashes to sets. Sets
    of the largest group need no comparison once all others have had theirs.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashes, number = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(number, kind="stable")
    starts = np.searchsorted(number[order], np.arange(len(hashes) + 1))
    held, ends = owner[order], np.cumsum(sizes)
    group, done, pairs = np.arange(len(sets)), np.zeros(len(sets), bool), []
    while True:
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(~done & (group != largest))
        if not len(left):
            return pairs
        for x in left[:max(1, len(left) // 8)] if done.any() else left[:1]:
            done[x] = True
            own = number[ends[x] - sizes[x]:ends[x]]
            common = np.bincount(np.concatenate([held[starts[h]:starts[h + 1]] for h in own]), minlength=len(sets))
            for y in np.flatnonzero(100 * common >= percent * (sizes[x] + sizes - common)):
                if group[y] != group[x]:
                    pairs.append((int(x), int(y)))
                    group[group == group[y]] = group[x]


def confirmed_links(docs: DataFrame, regions: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of a region, on full sets; they connect what is linked, not every pair."""
    sizes = regions.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = regions.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Each pair of blocks of a region meets in one group.
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("block", k).alias("low"), F.greatest("block", k).alias("high")))
    known = broadcast_if_small(placed.select("node", "component", others.alias("groups")), pin=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(known, "node").select("component", F.explode("groups").alias("g"), "node", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[int, np.ndarray]] = {}
        current, groups = None, Forest()

        def close() -> None:
            nodes, sets = [n for n, _ in held.values()], [s for _, s in held.values()]
            for x, y in linked(sets, percent) if len(sets) > 1 else []:
                groups.join(nodes[x], nodes[y])
            held.clear()

        for b in batches:
            for at in range(0, b.num_rows, 200):
                part = b.slice(at, 200)
                keys = zip(*(part.column(k).to_pylist() for k in (0, 1, 2)), strict=True)
                for key, node, s in zip(keys, part.column(3).to_pylist(), shingle_sets(part.column(4).cast(pa.binary()).to_pylist(), shingle), strict=True):
                    if key != current:
                        close()
                        current = key
                    if len(s):
                        same = held.setdefault(s.tobytes(), (node, s))[0]
                        if same != node:
                            groups.join(same, node)
        close()
        yield groups.links()

    by_group = texts.select("component", "g.low", "g.high", "node", "text").repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    return by_group.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text; other columns are ignored).

    Words are runs without ASCII white space, A-Z in lower case. Two documents
    are linked if the Jaccard similarity of their sets of ``shingle``-word runs
    is at least ``percent`` %. component_id is the smallest id that links lead to,
    and kept marks the document with it. A document without words has an empty
    set and no links. Rows with one id count as one document; a row without an
    id has no links, a null component and is kept. An empty table gives no rows.
    """
    sets = materialize(document_sets(docs, shingle))
    same = ["key", "other", "n_shingles"]
    unique = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature"))
    regions = materialize(connected_components(neighbour_links(unique)))
    links = connected_components(confirmed_links(docs, regions, shingle, percent))
    named = unique.select(*same, "node").join(links, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    found = sets.drop("signature").join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
