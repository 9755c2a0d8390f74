"""Packing documents into fixed-length training sequences by harmonic size classes.

Class k holds pieces of which exactly k fit into a sequence, so a sequence of
that class is full after k pieces, whatever came before or lies elsewhere.
Each task therefore packs its own documents without a shuffle or a search.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelpulse.llm import tokens

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Share of a sequence that k equal pieces must fill for a piece to stay uncut.
LEAST_FILL = 0.97


def cut_lengths(length: int, capacity: int, least_fill: float = LEAST_FILL) -> Iterator[tuple[int, int]]:
    """(class, length) of the pieces of a document, in order.

    Whole sequences come first. What is left stays in one piece if its class
    fills a sequence well, else the largest length of the form capacity // k is
    cut from it.
    """
    while length > 0:
        k = max(1, -(-capacity // length))
        while capacity // k > length:
            k += 1
        fits = capacity // length
        if fits and fits * length >= least_fill * capacity:
            yield fits, length
            return
        yield k, capacity // k
        length -= capacity // k


class HarmonicPacker:
    """Sequences of one task. ``add`` and ``finish`` give closed sequences as lists of pieces (document, start, length)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._open: dict[int, list[tuple]] = {}

    def add(self, doc: object, length: int) -> Iterator[list[tuple]]:
        start = 0
        for k, size in cut_lengths(length, self.capacity):
            filling = self._open.setdefault(k, [])
            filling.append((doc, start, size))
            start += size
            if len(filling) == k:
                yield self._open.pop(k)

    def finish(self) -> Iterator[list[tuple]]:
        """Join the classes' unfinished sequences, cutting pieces where a sequence is full.

        The last tokens go to sequences whose lengths are powers of two, which need no padding.
        """
        rest = [piece for k in sorted(self._open) for piece in self._open[k]]
        self._open = {}
        left = sum(size for _, _, size in rest)
        sequence, room = [], 0
        for doc, start, size in rest:
            while size:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                taken = min(size, room)
                sequence.append((doc, start, taken))
                start, size, room, left = start + taken, size - taken, room - taken, left - taken
                if not room:
                    yield sequence
                    sequence = []


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: its document, place in the document, ids, sequence and place in the sequence.

    ``docs`` has doc_id and text; other columns are ignored. Every row counts as
    a document of its own, also when ids repeat; null and empty texts hold only
    ``end_id``. ``ids`` are little-endian unsigned 32-bit values. Every id of
    every document lies in exactly one piece. An empty table gives no rows.
    """
    definition = tokens.tokenizer_text(tokenizer)
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokens.loaded(definition)
        packer = HarmonicPacker(capacity)
        sequence_id = TaskContext.get().partitionId() << 33

        def rows(sequences: Iterator[list[tuple]]) -> Iterator[tuple]:
            nonlocal sequence_id
            for sequence in sequences:
                offset = 0
                for (doc_id, ids), start, size in sequence:
                    yield doc_id, start, size, ids[4 * start:4 * (start + size)], len(ids) // 4, sequence_id, offset
                    offset += size
                sequence_id += 1

        def batch(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [[]] * len(schema)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                found = []
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).cast(pa.binary()).to_pylist()), strict=True):
                    ids += end
                    found += rows(packer.add((doc_id, ids), len(ids) // 4))
                yield batch(found)
        yield batch(list(rows(packer.finish())))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
