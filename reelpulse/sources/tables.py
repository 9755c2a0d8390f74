"""Reading the platform's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the cinema platform, one Parquet file each.
CINEMA_TABLES = (
    "user_events",
    "event_messages",
    "app_users",
    "film_work",
    "genre",
    "person",
    "genre_film_work",
    "person_film_work",
    "dispatch_log",
    "content_changes",
    "outbox_messages",
    "container_logs",
    "notify_tasks",
    "staff_settings",
    "worker_log",
    "account_records",
)


def use_utc(spark: SparkSession) -> None:
    """All dates and hours in this library are UTC calendar units."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).user_events``."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
