"""Snapshot sync: read a source table, transform it, and replace the target whole as a new version."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from reelpulse.sources.store import VersionedDataset


@dataclass
class JdbcSource:
    """A database table read in ``partitions`` parallel ranges of a numeric ``column``."""

    url: str
    table: str
    column: str
    lower: int
    upper: int
    partitions: int = 16
    properties: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, column=self.column, lowerBound=self.lower,
                               upperBound=self.upper, numPartitions=self.partitions, properties=self.properties)


@dataclass
class ParquetSource:
    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def sync_snapshot(spark: SparkSession, source: JdbcSource | ParquetSource,
                  transform: Callable[[DataFrame], DataFrame], target: str) -> str:
    """Write ``transform(source)`` as the next version of ``target`` and return its folder.

    Readers of the target keep the previous version until the new one is
    committed, so a snapshot is always replaced whole.
    """
    return VersionedDataset(spark, target).write(transform(source.read(spark)))
