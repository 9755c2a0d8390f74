"""Fixed-width token matrices for training, packed by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelpulse.llm import tokens

# Tokens a task packs together; sorting more of them gains little.
TOKENS_PER_GROUP = 4_000_000

ROWS = ("sequence_id long, n_tokens int, input_ids binary, position_ids binary, "
        "cumulative_lengths array<int>, doc_ids array<bigint>, starts array<bigint>")


class CapacityTree:
    """Segment tree over free capacities: finds the fullest sequence that still has room for a length."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self._count = [0] * (2 * self.size)
        self._at: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, free: int, sequence: int) -> None:
        self._at[free].append(sequence)
        self._add(free, 1)

    def _add(self, free: int, by: int) -> None:
        node = free + self.size
        while node:
            self._count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (free, sequence) of least free capacity >= length."""
        node = length + self.size
        while not self._count[node]:
            while node & 1:  # a right child: go up until there is a sibling to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        free = node - self.size
        self._add(free, -1)
        return free, self._at[free].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of item numbers; every length is at most ``capacity``."""
    tree, sequences = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[item])
        free, sequence = found if found else (capacity, len(sequences))
        if not found:
            sequences.append([])
        sequences[sequence].append(item)
        tree.put(free - lengths[item], sequence)
    return sequences


def token_rows(docs: DataFrame, capacity: int = 4096, end_id: int = 2, pad_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """One row per training sequence: a row of the id matrix with what attention and positions need.

    - input_ids: ``capacity`` little-endian unsigned 16-bit ids, ``pad_id`` after n_tokens
    - position_ids: as many 16-bit positions, starting at 0 in each segment
    - cumulative_lengths: 0 and the end of each segment
    - doc_ids, starts: each segment's document and its first token there

    Documents longer than ``capacity`` are cut into segments; no token is lost.
    Each row of ``docs`` (doc_id, text; other columns are ignored) is a document,
    also with a repeated or null id; a null or empty text holds only ``end_id``.
    An empty table gives no rows.
    """
    definition = tokens.tokenizer_text(tokenizer)
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    schema = pa.schema([("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("input_ids", pa.binary()), ("position_ids", pa.binary()),
                        ("cumulative_lengths", ints), ("doc_ids", longs), ("starts", longs)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokens.loaded(definition)
        sequence_id = TaskContext.get().partitionId() << 33
        segments: list[tuple[int, int, np.ndarray]] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id, held
            sequences = best_fit_decreasing([len(ids) for _, _, ids in segments], capacity)
            for at in range(0, len(sequences), 256):
                rows = []
                for sequence in sequences[at:at + 256]:
                    own = [segments[i] for i in sequence]
                    ends = np.cumsum([0] + [len(ids) for _, _, ids in own])
                    row, positions = np.full(capacity, pad_id, "<u2"), np.zeros(capacity, "<u2")
                    for (_, _, ids), start, end in zip(own, ends, ends[1:], strict=False):
                        row[start:end], positions[start:end] = ids, np.arange(end - start)
                    rows.append((sequence_id, int(ends[-1]), row.tobytes(), positions.tobytes(), ends.tolist(), [s[0] for s in own], [s[1] for s in own]))
                    sequence_id += 1
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
            segments.clear()
            held = 0

        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                for doc_id, found in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).cast(pa.binary()).to_pylist()), strict=True):
                    ids = np.append(np.frombuffer(found, "<u4"), end_id)
                    if ids.max() > 0xFFFF:
                        raise ValueError("an id does not fit 16 bits; use a smaller vocabulary")
                    segments += [(doc_id, k, ids[k:k + capacity].astype("<u2")) for k in range(0, len(ids), capacity)]
                    held += len(ids)
                    if held >= TOKENS_PER_GROUP:
                        yield from packed()
        yield from packed()

    return docs.select("doc_id", "text").mapInArrow(pack, ROWS)
