"""Removing benchmark passages from training documents.

Tasks index their documents in shards and search each shard for all phrases of
the benchmark. Words that no benchmark item has can't be part of a match, so
only runs of benchmark words enter the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.fm_index import FMIndex
from reelpulse.operators.joins import broadcast_if_small

WINDOW = 13
# Characters of benchmark text searched for at once; a larger benchmark takes several passes over the documents.
BLOCK_CHARACTERS = 50_000_000
# Words and bytes of text that a task indexes together.
SHARD_WORDS, SHARD_BYTES = 4_000_000, 32_000_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lower case for A-Z; a space for every other ASCII character that is neither letter nor digit.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
HITS = "doc_id long, text string, n_words long, hits array<int>, items array<string>"


class Phrases:
    """All windows of a set of items, as arrays of word numbers by length."""

    def __init__(self, items: list[tuple[str, str]]):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text.encode().translate(FOLD).split()]
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + WINDOW]), set()).add(item)
        self.by_length = {}
        for n in sorted({len(w) for w in owners}):
            own = [(w, sorted(of)) for w, of in owners.items() if len(w) == n]
            self.by_length[n] = (np.array([w for w, _ in own]), np.concatenate([[0], np.cumsum([len(of) for _, of in own])]), np.array([i for _, of in own for i in of]))

    def find(self, documents: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each document (word numbers, 0 for other words): which words are hit, and the items that occur."""
        lengths = np.array([len(d) + 1 for d in documents])
        starts = np.cumsum(lengths) - lengths
        words = np.concatenate([x for d in documents for x in (d, [0])]).astype(np.int64)
        edge = np.flatnonzero(np.diff(np.concatenate([[False], words > 0, [False]])))
        begin, end = edge[::2], edge[1::2]
        long = end - begin >= min(self.by_length, default=1)
        inside = np.zeros(len(words) + 1, np.int32)
        inside[begin[long]] += 1
        inside[end[long] + 1] -= 1  # with the 0 after each run
        origin = np.flatnonzero(np.cumsum(inside[:-1]))
        cover, pairs = np.zeros(len(words) + 1, np.int32), []
        if len(origin) and self.by_length:
            index = FMIndex(words[origin])
            for n, (phrases, first, items) in self.by_length.items():
                low, high = index.search(phrases)
                times = high - low
                which = np.repeat(np.arange(len(phrases)), times)
                rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[which]
                at = origin[index.locate(rows)]
                np.add.at(cover, at, 1)
                np.add.at(cover, at + n, -1)
                count = (first[1:] - first[:-1])[which]
                item = items[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[:-1][which], count)]
                pairs.append(np.repeat(np.searchsorted(starts, at, "right") - 1, count) * len(self.names) + item)
        hit = np.cumsum(cover[:-1]) > 0
        found = np.unique(np.concatenate(pairs)) if pairs else np.array([], np.int64)
        owner = found // max(1, len(self.names))
        ends = np.searchsorted(owner, np.arange(len(documents) + 1))
        return ([np.flatnonzero(hit[s:s + n - 1]) for s, n in zip(starts, lengths, strict=True)],
                [found[a:b] % len(self.names) if b > a else found[:0] for a, b in zip(ends, ends[1:], strict=False)])


def benchmark_blocks(benchmark: DataFrame, characters: int = BLOCK_CHARACTERS) -> Iterator[list[tuple[str, str]]]:
    """The items with an id and text, in blocks of about so many characters."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // characters)
    for k in range(blocks):
        yield [tuple(r) for r in items.where(F.crc32("item_id") % blocks == k).collect()]


def add_hits(docs: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """``docs`` (columns of HITS) with the words hit by ``items`` and their names added."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(shared.value)
        number = phrases.vocabulary.get
        held, documents, words, size = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            hits, found = phrases.find(documents)
            table = pa.Table.from_batches(held).combine_chunks()
            before = zip(table["hits"].to_pylist(), table["items"].to_pylist(), strict=True)
            merged = [(np.union1d(h, old).astype("int32") if old else h.astype("int32"), sorted({*names, *(phrases.names[i] for i in f)}))
                      for (old, names), h, f in zip(before, hits, found, strict=True)]
            columns = [table["doc_id"], table["text"], pa.array(map(len, documents), pa.int64()), pa.array([m[0] for m in merged], schema.field("hits").type),
                       pa.array([m[1] for m in merged], schema.field("items").type)]
            return pa.table(columns, schema=schema).combine_chunks().to_batches()[0]

        for b in batches:
            for at in range(0, b.num_rows, 200):
                part = b.slice(at, 200)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                for text in texts:
                    split = text.translate(FOLD).split() if text else []
                    documents.append(np.fromiter((number(w, 0) for w in split), np.int32, len(split)))
                    words, size = words + len(split), size + len(text or b"")
                held.append(part)
                if words >= SHARD_WORDS or size >= SHARD_BYTES:
                    yield flush()
                    held, documents, words, size = [], [], 0, 0
        if held:
            yield flush()

    return docs.mapInArrow(search, HITS)


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, text, n_words, hits (positions of words inside an occurrence) and items (sorted names) of every row of ``docs``.

    A phrase is 13 consecutive words of an item, or all words of a shorter one.
    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. A null text has no words. Items without an id or a word are
    left out; items with the same id count as one name. Repeated rows get equal
    results, and an empty table on either side is no error.
    """
    none = docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    return reduce(add_hits, list(benchmark_blocks(benchmark)) or [[]], none)


def without_words(text: str, hits: list[int]) -> str:
    """``text`` without the runs of words at the sorted positions ``hits``, from each run's first letter to its last."""
    spans = [m.span() for m in WORD.finditer(text.encode().translate(FOLD).decode())]
    parts, at, last = [], 0, -2
    for hit in hits:
        if hit > last + 1:
            parts.append(text[at:spans[hit][0]])
        at, last = spans[hit][1], hit
    return "".join(parts) + text[at:]


def decontaminate(docs: DataFrame, benchmark: DataFrame, most_hit: float = 0.05) -> DataFrame:
    """``docs`` without benchmark text.

    Documents of which benchmark text makes the share ``most_hit`` or more are
    left out; the others lose just that text. All columns of ``docs`` stay, whatever
    their names. Null texts and texts without words stay as they are, repeated rows
    get equal results, and an empty table on either side is no error.
    """
    schema = pa.schema([("of_doc", pa.int64()), ("of_text", pa.int64()), ("rest", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rest = [without_words(t, h) if len(h) < most_hit * n else None for t, n, h in zip(*(b.column(k).to_pylist() for k in (2, 3, 4)), strict=True)]
            yield pa.record_batch([b.column(0), b.column(1), pa.array(rest, pa.string())], schema=schema)

    found = find_benchmark(docs, benchmark).where(F.size("hits") > 0).select("doc_id", F.xxhash64("text"), "text", "n_words", "hits")
    changed = broadcast_if_small(found.mapInArrow(cut, "of_doc long, of_text long, rest string").distinct(), pin=True)
    joined = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(changed, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text")), "left")
    text = F.when(F.col("of_text").isNull(), F.col("text")).otherwise(F.col("rest"))
    left = joined.where("of_text is null or rest is not null").select("row", text.alias("cut"))
    return left.select(*[(F.col("cut") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
