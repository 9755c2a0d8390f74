"""Current state folded from the workers' log: rule runs and delivery attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.keyed import top_k_per_group
from reelpulse.plans.messaging import MAX_ATTEMPTS

RUN_STATE = ["rule_id", "status", "is_dry_run", "started_at", "finished_at", "matched_users", "after_cap_users",
             "dispatched_users", "error"]


def rule_runs(log: DataFrame) -> DataFrame:
    """One row per rule run as its newest record states it, with the number of times it was started."""
    runs = log.filter((F.col("kind") == "rule_run") & F.col("run_id").isNotNull())
    started = F.when(F.col("status") == "running", F.col("record_id"))
    return (runs.groupBy("run_id")
            .agg(F.max_by(F.struct(*RUN_STATE), "record_id").alias("last"), F.count_distinct(started).alias("starts"))
            .select("run_id", "last.*", "starts"))


def recorded_deliveries(log: DataFrame) -> DataFrame:
    """(result_id, message_id, attempted_at, ok, error) of each delivery in the workers' log, repeats left out."""
    return (log.filter(F.col("kind") == "delivery").dropDuplicates(["record_id"])
            .select(F.col("record_id").alias("result_id"), "message_id", F.col("recorded_at").alias("attempted_at"),
                    F.coalesce("succeeded", F.lit(False)).alias("ok"), "error"))


def delivery_results(log: DataFrame, outbox: DataFrame) -> DataFrame:
    """What each delivery attempt did to its message: sent, retry, dead or ignored.

    A message is settled after ``MAX_ATTEMPTS`` attempts at the latest, so its
    first few decide everything and later ones are ignored without ordering them.
    """
    attempts = (log.filter(F.col("kind") == "delivery")
                .select(F.col("record_id").alias("attempt_id"), "message_id", "recorded_at",
                        F.coalesce("succeeded", F.lit(False)).alias("succeeded"))
                .dropDuplicates(["attempt_id"]))
    first = (top_k_per_group(attempts, ["message_id"], [F.col("recorded_at"), F.col("attempt_id")], MAX_ATTEMPTS)
             .groupBy("message_id").agg(F.array_sort(F.collect_list(F.struct("pos", "attempt_id", "succeeded"))).alias("first")))
    no_address = (F.col("channel") == "email") & (F.coalesce("recipient_address", F.lit("")) == "")
    success = F.array_position(F.transform("first", lambda a: a["succeeded"]), True)
    # The attempt that settles the message; 0 when it was settled before.
    settled = (F.when(F.col("status").isin("sent", "dead"), 0).when(no_address, 1)
               .otherwise(F.least(F.when(success > 0, success), F.greatest(F.lit(1), MAX_ATTEMPTS - F.col("attempts")))))
    messages = outbox.withColumnRenamed("id", "message_id").join(first, "message_id").select(
        "message_id", "attempts", no_address.alias("no_address"), settled.cast("int").alias("settled"),
        F.transform("first", lambda a: a["attempt_id"]).alias("first_ids"))
    position = F.array_position("first_ids", F.col("attempt_id")).cast("int")
    counts = (F.col("position") > 0) & (F.col("position") <= F.col("settled"))
    number = F.col("attempts") + F.when(counts, F.col("position")).otherwise(F.col("settled"))
    result = (F.when(~counts, "ignored").when(F.col("no_address"), "dead").when(F.col("succeeded"), "sent")
              .when(F.col("attempt_number") >= MAX_ATTEMPTS, "dead").otherwise("retry"))
    retry_at = F.timestamp_micros(F.unix_micros("recorded_at") + (30_000_000 * F.pow(F.lit(2), F.col("attempt_number"))).cast("long"))
    return (attempts.join(messages, "message_id").withColumn("position", position)
            .withColumn("attempt_number", number.cast("int")).withColumn("result", result)
            .select("attempt_id", "message_id", "attempt_number", "result",
                    F.when(F.col("result") == "retry", retry_at).alias("retry_at")))


# Reference SQL (DuckDB).
RULE_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM worker_log WHERE kind = 'rule_run' AND run_id IS NOT NULL)
SELECT run_id, rule_id, status, is_dry_run, started_at, finished_at, matched_users, after_cap_users, dispatched_users, error,
       (SELECT count(*) FROM r s WHERE s.run_id = r.run_id AND s.status = 'running') AS starts
FROM r QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY record_id DESC) = 1
"""
