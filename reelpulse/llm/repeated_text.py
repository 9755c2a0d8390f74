"""Removing long passages that occur more than once anywhere in the corpus.

Every window of LENGTH bytes picks an anchor in itself by its content alone, so
equal windows pick equal anchors wherever they lie. The windows of an anchor
form a segment. Only segments whose anchor text occurs again can hold a repeat;
they meet in shards by anchor text. Equal segments are counted, and the
different ones of a shard are compared through its suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.near_duplicates import constants, mixed
from reelpulse.llm.suffix_array import repeated_prefixes, suffix_array
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.sources.store import materialize

LENGTH = 400
# Half a window: each window holds this much text from its anchor on.
CORE = LENGTH // 2
# Bytes that are worked on at once; longer texts are read in overlapping parts.
CHUNK = 2_000_000
# Different segments of one anchor text that a shard takes; windows of more common anchors are counted by their hashes.
MOST_SEGMENTS = 3_000

BYTES = constants(256, 11)
BASES = constants(2, 12)
KEY = ["core", "one", "two", "size"]


class Hashes:
    """Hashes of any stretches of a byte array in constant time each."""

    def __init__(self, data: np.ndarray):
        self._parts = []
        for base in BASES:
            powers = np.cumprod(np.append(np.uint64(1), np.full(len(data), base)))
            inverse = np.cumprod(np.append(np.uint64(1), np.full(len(data), np.uint64(pow(int(base), -1, 1 << 64)))))
            self._parts.append((np.append(np.uint64(0), np.cumsum(BYTES[data] * powers[:-1])), inverse))

    def of(self, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
        sums, inverse = self._parts[which]
        return mixed((sums[ends] - sums[starts]) * inverse[starts]).view(np.int64)


def anchors(data: np.ndarray) -> np.ndarray:
    """For each window, the position of the smallest 8-byte hash among its first CORE + 1 positions, the first of equal ones."""
    n, width = len(data) - LENGTH + 1, CORE + 1
    padded = np.append(data, np.zeros(8, np.uint8))
    grams = np.ndarray((len(data),), "<u8", padded.tobytes(), strides=(1,))
    keys = (mixed(grams[:n + CORE]) & ~np.uint64(0xFFFFFF)) | np.arange(n + CORE, dtype=np.uint64)
    blocks = np.append(keys, np.full(-len(keys) % width, np.uint64(2**64 - 1))).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(backward[:n], forward[CORE:CORE + n]) & np.uint64(0xFFFFFF)).astype(np.int64)


def segments(docs: DataFrame) -> DataFrame:
    """The segments of all documents: hashes of anchor text (core) and segment (one, two), number of windows less one, and place."""
    names = [*KEY, "doc_id", "text_hash", "start"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(parts: list[tuple]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(p[3] for p in parts), np.uint8)
            lengths = np.array([len(p[3]) for p in parts])
            begins = np.cumsum(lengths) - lengths
            at = anchors(data)
            owner = np.repeat(np.arange(len(parts)), lengths)[:len(at)]
            whole = np.flatnonzero(np.arange(len(at)) + LENGTH <= (begins + lengths)[owner])
            first = np.flatnonzero(np.concatenate([[True], (np.diff(at[whole]) != 0) | (np.diff(owner[whole]) != 0)]))
            low, high = whole[first], whole[np.append(first[1:], len(whole)) - 1]
            hashes, of = Hashes(data), owner[low]
            place = [np.array([p[k] for p in parts], object)[of] for k in (0, 1)]
            starts = low - begins[of] + np.array([p[2] for p in parts])[of]
            columns = [hashes.of(at[low], at[low] + CORE, 0), hashes.of(low, high + LENGTH, 0), hashes.of(low, high + LENGTH, 1), high - low, *place, starts]
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

        parts, size = [], 0
        for b in batches:
            for at in range(0, b.num_rows, 200):
                part = b.slice(at, 200)
                for doc_id, text_hash, text in zip(*(part.column(k).to_pylist() for k in range(3)), strict=True):
                    for start in range(0, len(text) - LENGTH + 1, CHUNK):
                        parts.append((doc_id, text_hash, start, text[start:start + CHUNK + LENGTH - 1]))
                        size += len(parts[-1][3])
                        if size >= CHUNK:
                            yield batch(parts)
                            parts, size = [], 0
        if parts:
            yield batch(parts)

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= LENGTH)
    return texts.mapInArrow(find, ", ".join(f"{n} long" for n in names))


def compared(texts: DataFrame) -> DataFrame:
    """KEY, low and high: the runs of windows of each segment (KEY, text) that another segment of its shard has too."""
    names = [*KEY, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard(rows: dict[tuple, bytes]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(x for text in rows.values() for x in (text, b"\0")), np.uint8).astype(np.int32) + 2
            ends = np.cumsum([len(t) + 1 for t in rows.values()])
            data[ends - 1] = 1  # ends each segment
            data = np.append(data, 0)
            starts = ends - [len(t) + 1 for t in rows.values()]
            candidates = np.zeros(len(data), bool)
            for start, end in zip(starts, ends, strict=True):
                candidates[start:end - LENGTH] = True
            found = repeated_prefixes(data, suffix_array(data, depth=LENGTH), candidates, LENGTH)
            edges = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
            low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
            of = np.searchsorted(ends, low, "right")
            keys = np.array(list(rows), np.int64).reshape(-1, len(KEY))[of]
            return pa.record_batch([pa.array(c, pa.int64()) for c in (*keys.T, low - starts[of], high - starts[of])], names=names)

        rows, size, core = {}, 0, None
        for b in batches:
            for *key, text in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if size >= CHUNK and key[0] != core:
                    yield shard(rows)
                    rows, size = {}, 0
                core = key[0]
                if tuple(key) not in rows:
                    rows[tuple(key)] = text
                    size += len(text)
        if rows:
            yield shard(rows)

    return texts.repartition("core").sortWithinPartitions("core").mapInArrow(compare, ", ".join(f"{n} long" for n in names))


def counted(texts: DataFrame) -> DataFrame:
    """The same as ``compared`` for anchor texts with very many different segments: each window by itself."""
    names = [*KEY, "low", "first", "second"]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for *key, text in zip(*(c.to_pylist() for c in b.columns), strict=True):
                hashes, low = Hashes(np.frombuffer(text, np.uint8)), np.arange(len(text) - LENGTH + 1)
                columns = [*(np.full(len(low), k) for k in key), low, hashes.of(low, low + LENGTH, 0), hashes.of(low, low + LENGTH, 1)]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    each = texts.mapInArrow(windows, ", ".join(f"{n} long" for n in names)).distinct()
    again = each.groupBy("first", "second").count().where("count > 1").drop("count")
    return each.join(again, ["first", "second"]).select(*KEY, "low", F.col("low").alias("high"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """of_doc, of_text (hash) and ranges (start, end in bytes) of the text to remove from each document that has any."""
    every = materialize(segments(docs))
    cores = every.groupBy("core").count().where("count > 1").select("core")
    found = materialize(every.join(broadcast_if_small(cores, pin=True), "core"))
    different = materialize(found.groupBy(*KEY).agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "text_hash", "start")).alias("at")))
    common = different.groupBy("core").agg(F.count("*").alias("segments")).where("segments > 1")
    places = different.join(common, "core").select(*KEY, "segments", F.col("at.doc_id").alias("of_doc"), F.col("at.text_hash").alias("of_text"), "at.start")
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text"))
    piece = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), (F.col("size") + LENGTH).cast("int"))
    places = materialize(places)

    def texts(which: Column) -> DataFrame:
        return docs.select("doc_id", "text").join(places.where(which), same).select(*KEY, piece.alias("piece"))

    few, many = texts(F.col("segments") <= MOST_SEGMENTS), texts(F.col("segments") > MOST_SEGMENTS)
    whole = different.where("times > 1").select(*KEY, F.lit(0).cast("long").alias("low"), F.col("size").alias("high"))
    repeats = compared(few).unionByName(counted(many)).unionByName(whole)
    removed = found.join(repeats, KEY).select("doc_id", "text_hash", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + LENGTH).alias("end"))
    return removed.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text")).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) of every row of ``docs`` (doc_id, text; other columns are ignored).

    A byte is removed if a string of LENGTH bytes covers it that starts at any
    other place of the corpus too, in the same text or another; n_spans counts
    the removed runs. Texts are read as UTF-8; kept may end inside a character.
    A null text is empty. Repeated rows repeat each other's text. An empty table
    gives no rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, ranges in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                text, parts, at, spans = text or b"", [], 0, 0
                for r in sorted(ranges or [], key=lambda r: r["start"]):
                    if r["start"] > at or not spans:
                        parts.append(text[at:r["start"]])
                        spans += 1
                    at = max(at, r["end"])
                kept = b"".join(parts) + text[at:]
                rows.append((len(text), len(text) - len(kept), spans, kept))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.record_batch([b.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True))], schema=schema)

    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text"))
    joined = docs.select("doc_id", "text").join(repeated_ranges(docs), same, "left")
    return joined.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "ranges").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
