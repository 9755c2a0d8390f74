"""Tables that micro-batches add to: immutable commits, and a manifest of those that hold the current rows.

A commit is a folder of Parquet files, split by one partition column. Each
batch adds a fresh commit; compaction merges the fresh ones into the settled
rows of the partitions they touch. The newest manifest names the commits, so a
read opens the folders of the partitions it wants and lists no others. A batch
replayed after a restart finds its number in the manifest and adds nothing.

A table has one writer. A second one fails instead of hiding the first one's
rows, since no manifest is ever replaced.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelpulse.sources.store import FileSystem

# Replaced commits that stay for readers of older manifests.
KEPT_COMMITS = 100


@dataclass(frozen=True)
class Manifest:
    """What a table holds: the commit of each partition's settled rows, and the partitions of each fresh commit."""

    number: int = 0
    schema: str = ""
    last_batch: int = -1
    last_parts: list[str] = field(default_factory=list)
    settled: dict[str, str] = field(default_factory=dict)
    fresh: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)

    def parts(self) -> set[str]:
        return set(self.settled).union(*self.fresh.values())


class BatchTable:
    """``partition`` names the column that splits commits into folders; without one a commit is a single part."""

    def __init__(self, spark: SparkSession, root: str, partition: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition = partition
        self.fs = FileSystem(spark)
        self._known = 0
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/_manifests/{number:012d}.json"

    def manifest(self) -> Manifest:
        """The newest manifest. Their numbers have no gaps, so a search by doubling steps finds it without a listing."""
        step = 1
        while self.fs.exists(self._manifest_path(self._known + step)):
            self._known += step
            step *= 2
        while step > 1:
            step //= 2
            if self.fs.exists(self._manifest_path(self._known + step)):
                self._known += step
        return Manifest(**json.loads(self.fs.read_text(self._manifest_path(self._known)))) if self._known else Manifest()

    def _publish(self, manifest: Manifest) -> None:
        manifest = replace(manifest, number=manifest.number + 1)
        self.fs.write_new_text(self._manifest_path(manifest.number), json.dumps(asdict(manifest)))

    def store(self, rows: DataFrame) -> str:
        """Write ``rows`` as a commit that no manifest names yet, in few files, with busy partitions shared by several tasks."""
        commit = uuid.uuid4().hex
        split = [self.partition] if self.partition else []
        rows.hint("rebalance", *split).write.partitionBy(*split).parquet(self._folder(commit))
        self._made.add(commit)
        return commit

    def _folder(self, commit: str) -> str:
        return f"{self.root}/commit={commit}"

    def _parts_of(self, commit: str) -> list[str]:
        if not self.partition:
            return [""]
        return [n for n in self.fs.list_names(self._folder(commit)) if n.startswith(f"{self.partition}=")]

    def add(self, commit: str, schema: T.StructType, batch_id: int, **notes: int) -> None:
        """Make a stored commit part of the table as the rows of ``batch_id``."""
        old, parts = self.manifest(), self._parts_of(commit)
        self._publish(replace(old, schema=schema.json(), last_batch=batch_id, last_parts=parts,
                              fresh=old.fresh | {commit: parts}, notes=old.notes | notes))

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        """Add one batch's rows once; False when the batch was already there."""
        if batch_id <= self.manifest().last_batch:
            return False
        self.add(self.store(rows), rows.schema, batch_id)
        return True

    def settle(self, rows: DataFrame, parts: Collection[str], batch_id: int | None = None) -> None:
        """Let ``rows`` replace the settled rows of ``parts`` and all fresh commits."""
        commit = self.store(rows)
        old = self.manifest()
        settled = {p: c for p, c in old.settled.items() if p not in parts} | {p: commit for p in self._parts_of(commit)}
        self._publish(replace(old, schema=rows.schema.json(), settled=settled, fresh={},
                              last_batch=old.last_batch if batch_id is None else batch_id))
        self._forget((set(old.fresh) | set(old.settled.values())) - set(settled.values()))

    def _forget(self, commits: set[str]) -> None:
        """Remove replaced commits, after a while, if this object wrote them."""
        self._replaced += sorted(commits & self._made)
        while len(self._replaced) > KEPT_COMMITS:
            commit = self._replaced.pop(0)
            self._made.discard(commit)
            self.fs.delete_tree(self._folder(commit))

    def _read(self, manifest: Manifest, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(manifest.schema))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders)
                .select(*schema.fieldNames()))

    def read_commit(self, commit: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._folder(commit)).select(*schema.fieldNames())

    def read_settled(self, manifest: Manifest, parts: Collection[str] | None = None) -> DataFrame:
        return self._read(manifest, [f"{self._folder(c)}/{p}" for p, c in manifest.settled.items()
                                     if parts is None or p in parts])

    def read_fresh(self, manifest: Manifest, parts: Collection[str] | None = None) -> DataFrame:
        return self._read(manifest, [f"{self._folder(c)}/{p}" for c, held in manifest.fresh.items() for p in held
                                     if parts is None or p in parts])

    def read(self, parts: Collection[str] | None = None) -> DataFrame | None:
        """Settled and fresh rows of ``parts`` (default: all); None before the first batch."""
        manifest = self.manifest()
        if not manifest.number:
            return None
        return self.read_settled(manifest, parts).unionByName(self.read_fresh(manifest, parts))
