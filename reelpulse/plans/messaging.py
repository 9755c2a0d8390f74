"""Notification tasks to outbox rows, and set-based outbox state changes.

The outbox is a keyed table (task_id, user_id, run_at). Every state change is
a DataFrame transform that returns the changed rows; ``apply_changes`` merges
them back by id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import ids, times
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.operators.keyed import first_per_key, top_k_per_group
from reelpulse.plans import templates

CHANNELS = ("email", "ws")
FINAL_STATUSES = ("sent", "dead")
MAX_ATTEMPTS = 5
RETRY_BASE_SECONDS = 30


def tasks_from_requests(requests: DataFrame, templates_df: DataFrame, tasks: DataFrame) -> DataFrame:
    """Requests (request_id, kind, template_code, user_id, channel, params, idempotency_key, requested_at)
    to tasks, reusing the existing task of a known idempotency key.

    A request needs an active template and channel email or ws. NULL keys
    never collide; among new requests with one key the earliest wins.
    Returns (request_id, task_id, name, template_id, channel, user_id, params, created).
    """
    active = templates_df.filter(F.col("is_active")).select(F.col("id").alias("template_id"),
                                                          F.col("code").alias("template_code"))
    ok = requests.filter(F.col("channel").isin(*CHANNELS)).join(active, "template_code")
    default_name = F.when(F.col("kind") == "user_event",
                          F.concat_ws(":", F.lit("event"), "template_code", "user_id")) \
        .otherwise(F.concat(F.lit("task:"), F.col("template_code")))
    keyed = ok.filter(F.col("idempotency_key").isNotNull())
    existing = tasks.filter(F.col("idempotency_key").isNotNull()).select("idempotency_key",
                                                                        F.col("id").alias("existing_id"))
    first_new = first_per_key(keyed.join(existing, "idempotency_key", "left_anti")
                              .select("idempotency_key", "request_id", "requested_at"),
                              ["idempotency_key"], ["requested_at", "request_id"]) \
        .select("idempotency_key", F.col("request_id").alias("owner_request"))
    resolved = (ok.join(existing, "idempotency_key", "left").join(first_new, "idempotency_key", "left")
                .withColumn("new_id", ids.url_uuid5(F.concat(F.lit("task:"),
                                                             F.coalesce("owner_request", "request_id")))))
    return resolved.select(
        "request_id", F.coalesce("existing_id", "new_id").alias("task_id"), default_name.alias("name"),
        "template_id", "channel", "user_id", "params",
        (F.col("existing_id").isNull() & (F.col("owner_request").isNull()
                                          | (F.col("owner_request") == F.col("request_id")))).alias("created"))


def expand_recipients(audience: DataFrame, users: DataFrame, task_keys: list[str],
                      channel: Column | str = "email", all_users_tasks: DataFrame | None = None) -> DataFrame:
    """One row per task and known user; repeated ids collapse; email needs an address.

    ``audience`` holds ``task_keys`` and ``user_id`` (an exploded id list).
    ``all_users_tasks`` holds the ``task_keys`` of tasks addressed to every
    user; they are crossed with the users, the task side broadcast when a
    count proves it small.
    """
    ch = F.lit(channel) if isinstance(channel, str) else channel
    known = users.select(F.col("id").alias("user_id"), F.col("email"))
    if all_users_tasks is not None:
        everyone = known.select("user_id").crossJoin(broadcast_if_small(all_users_tasks.select(*task_keys).distinct()))
        audience = audience.select(*task_keys, "user_id").unionByName(everyone.select(*task_keys, "user_id"))
    rows = (audience.select(*task_keys, "user_id", ch.alias("_channel")).distinct().join(known, "user_id")
            .filter((F.col("_channel") != "email") | F.col("email").isNotNull()))
    return rows.select(*task_keys, "user_id", F.when(F.col("_channel") == "email", F.col("email"))
                       .alias("recipient_address"), F.col("_channel").alias("channel"))


def merge_params(base: Column, override: Column) -> Column:
    """Shallow merge of two ``map<string,string>``: keys of ``override`` win."""
    o = F.coalesce(override, F.create_map().cast("map<string,string>"))
    b = F.coalesce(base, F.create_map().cast("map<string,string>"))
    return F.map_concat(F.map_filter(b, lambda k, v: ~F.array_contains(F.map_keys(o), k)), o)


def json_object_to_map(text: Column) -> Column:
    """A JSON object as ``map<string,string>`` with every value kept as JSON text."""
    return F.from_json(text, "map<string,string>")


def render_messages(recipients: DataFrame, templates_by_code: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Render subject and body per recipient from its template; HTML bodies are escaped.

    ``recipients`` carries ``template_code``, the user's fields and ``params``
    (a map). Each template compiles once into column expressions; recipients
    with an undefined variable get ``render_error`` and no text.
    """
    subject = F.lit(None).cast("string")
    body = F.lit(None).cast("string")
    fmt = F.lit(None).cast("string")
    missing = F.lit(False)
    code = F.col("template_code")
    for c, t in templates_by_code.items():
        html = t.get("body_format", "text") == "html"
        s = templates.compile_template(t["subject_template"])
        b = templates.compile_template(t["body_template"], escape=html)
        subject = F.when(code == c, s.text).otherwise(subject)
        body = F.when(code == c, b.text).otherwise(body)
        fmt = F.when(code == c, F.lit("html" if html else "text")).otherwise(fmt)
        missing = F.when(code == c, s.missing | b.missing).otherwise(missing)
    known = code.isin(*templates_by_code) if templates_by_code else F.lit(False)
    error = F.when(~known, "unknown template").when(missing, "undefined variable")
    out = recipients.withColumn("render_error", error)
    return out.select("*", F.when(error.isNull(), subject).alias("subject"),
                      F.when(error.isNull(), body).alias("body"), F.when(error.isNull(), fmt).alias("body_format"))


def message_id(task_id: Column, user_id: Column, run_at: Column) -> Column:
    """An id derived from the outbox key, stable across reruns."""
    return ids.url_uuid5(F.concat_ws("|", task_id, user_id, F.date_format(run_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))


OUTBOX_KEY = ["task_id", "user_id", "run_at"]


def enqueue_messages(outbox: DataFrame, rendered: DataFrame, as_of=times.DEFAULT_AS_OF) -> DataFrame:
    """The outbox with new messages added as pending; existing keys are left untouched."""
    content = [c for c in ("channel", "recipient_address", "subject", "body", "body_format") if c in rendered.columns]
    new = (first_per_key(rendered.join(outbox.select(*OUTBOX_KEY), OUTBOX_KEY, "left_anti"), OUTBOX_KEY,
                         content or ["task_id"])
           .select(message_id(F.col("task_id"), F.col("user_id"), F.col("run_at")).alias("id"), *OUTBOX_KEY,
                   *[F.col(c) if c in rendered.columns else F.lit(None).cast(outbox.schema[c].dataType).alias(c)
                     for c in ("channel", "recipient_address", "subject", "body", "body_format")],
                   F.lit("pending").alias("status"), F.lit(0).alias("attempts"),
                   F.lit(None).cast("string").alias("last_error"),
                   F.lit(None).cast("timestamp").alias("next_attempt_at"),
                   times.ts(as_of).alias("created_at"), F.lit(None).cast("timestamp").alias("queued_at"),
                   F.lit(None).cast("timestamp").alias("sent_at")))
    return outbox.unionByName(new.select(*outbox.columns))


def claim_messages(outbox: DataFrame, as_of=times.DEFAULT_AS_OF, n: int = 200) -> DataFrame:
    """The ``n`` oldest due pending messages, marked queued at ``as_of``."""
    now = times.ts(as_of)
    due_at = F.coalesce("next_attempt_at", "created_at")
    due = outbox.filter((F.col("status") == "pending")
                        & (F.col("next_attempt_at").isNull() | (F.col("next_attempt_at") <= now)))
    return (due.select("id", due_at.alias("due_at")).orderBy("due_at", "id").limit(n)
            .select("id", "due_at", F.lit("queued").alias("status"), now.alias("queued_at"),
                    F.lit(None).cast("timestamp").alias("next_attempt_at")))


def claim_log(claimed: DataFrame, worker_id: str, as_of=times.DEFAULT_AS_OF) -> DataFrame:
    return claimed.select(F.lit(worker_id).alias("worker_id"), F.lit("claim").alias("operation"),
                          F.col("id").alias("message_id"), F.lit(None).cast("string").alias("note"),
                          times.ts(as_of).alias("created_at"))


def apply_changes(outbox: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite the changed columns of rows whose id appears in ``changes``."""
    cols = [c for c in changes.columns if c != "id" and c in outbox.columns]
    c = changes.select("id", *[F.col(x).alias(f"_new_{x}") for x in cols]).withColumn("_hit", F.lit(True))
    merged = outbox.join(c, "id", "left")
    return merged.select(*[F.when(F.col("_hit"), F.col(f"_new_{x}")).otherwise(F.col(x)).alias(x)
                           if x in cols else F.col(x) for x in outbox.columns])


def requeue_stuck(outbox: DataFrame, as_of=times.DEFAULT_AS_OF, queued_seconds: int = 300,
                  sending_seconds: int = 600) -> DataFrame:
    """Messages stuck in queued or sending go back to pending, with a note in the error text."""
    stuck = (((F.col("status") == "queued") & (F.col("queued_at") < times.minus(as_of, seconds=queued_seconds)))
             | ((F.col("status") == "sending") & (F.col("queued_at") < times.minus(as_of, seconds=sending_seconds))))
    return (outbox.filter(F.coalesce(stuck, F.lit(False)))
            .select("id", F.col("status").alias("old_status"), F.lit("pending").alias("status"),
                    F.lit(None).cast("timestamp").alias("next_attempt_at"),
                    F.concat(F.coalesce("last_error", F.lit("")), F.lit(" [recovery: stuck from "), F.col("status"),
                             F.lit("]")).alias("last_error")))


def apply_delivery_results(outbox: DataFrame, results: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """New state of messages with delivery results (result_id, message_id, attempted_at, ok, error).

    Attempts apply in time order until the first final outcome: success is
    ``sent``; a failure is ``dead`` at the attempt limit (or at once for an
    email without address), else ``pending`` with a retry after
    30 x 2^attempts seconds. Results for final messages are ignored.
    """
    open_msgs = outbox.filter(~F.col("status").isin(*FINAL_STATUSES)).select(
        "id", "attempts", "channel", "recipient_address")
    w = Window.partitionBy("id").orderBy("attempted_at", "result_id")
    r = (results.withColumnRenamed("message_id", "id")
         .join(open_msgs, "id")
         .withColumn("k", F.row_number().over(w))
         .withColumn("n_attempts", F.col("attempts") + F.col("k"))
         .withColumn("no_address", (F.col("channel") == "email") & F.col("recipient_address").isNull()))
    final = F.col("ok") | F.col("no_address") | (F.col("n_attempts") >= max_attempts)
    r = r.withColumn("is_final", final)
    first_final = r.filter("is_final").groupBy("id").agg(F.min("k").alias("_stop"))
    kept = r.join(first_final, "id", "left").filter(F.col("_stop").isNull() | (F.col("k") <= F.col("_stop")))
    last = kept.groupBy("id").agg(F.max_by(F.struct("k", "ok", "n_attempts", "attempted_at", "error", "no_address"),
                                           "k").alias("_r"))
    delay = F.make_dt_interval(secs=F.lit(RETRY_BASE_SECONDS) * F.pow(F.lit(2), F.col("_r.n_attempts")))
    status = (F.when(F.col("_r.ok"), "sent")
              .when(F.col("_r.no_address") | (F.col("_r.n_attempts") >= max_attempts), "dead")
              .otherwise("pending"))
    return last.select(
        "id", status.alias("status"), F.col("_r.n_attempts").cast("int").alias("attempts"),
        F.when(F.col("_r.ok"), F.lit(None).cast("string"))
         .when(F.col("_r.no_address"), F.lit("no recipient address")).otherwise(F.col("_r.error")).alias("last_error"),
        F.when(status == "pending", F.col("_r.attempted_at") + delay).alias("next_attempt_at"),
        F.when(F.col("_r.ok"), F.col("_r.attempted_at")).alias("sent_at"))


def user_inbox(outbox: DataFrame, n: int = 50) -> DataFrame:
    ranked = top_k_per_group(outbox, ["user_id"], [F.col("created_at").desc(), F.col("id").asc()], n)
    return ranked.select("user_id", F.col("pos").cast("int").alias("pos"), "id", "channel", "subject", "body",
                         "body_format", "status", "sent_at", "created_at")


def task_report(tasks: DataFrame, templates_df: DataFrame) -> DataFrame:
    return tasks.join(templates_df.select(F.col("id").alias("template_id"), F.col("code").alias("template_code"),
                                          F.col("name").alias("template_name")), "template_id")


def message_report(outbox: DataFrame) -> DataFrame:
    """Failed messages without bodies, newest first: dead, failed or carrying an error."""
    failed = F.col("status").isin("dead", "failed") | F.col("last_error").isNotNull()
    return (outbox.filter(failed)
            .select("id", "task_id", "user_id", "channel", "status", "attempts", "last_error", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id").asc()))


def outbox_status_summary(outbox: DataFrame) -> DataFrame:
    return outbox.groupBy("channel", "status").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("attempts").cast("bigint").alias("attempts"),
        F.min("created_at").alias("oldest_created_at"),
        F.count_if(F.col("recipient_address").isNull()).alias("no_address"))


# Reference SQL (DuckDB) for the outbox reports at their default parameters.
CLAIM_MESSAGES_SQL = """
SELECT id, COALESCE(next_attempt_at, created_at) AS due_at, 'queued' AS status,
       TIMESTAMPTZ '2026-11-15 00:00:00+00' AS queued_at, CAST(NULL AS TIMESTAMPTZ) AS next_attempt_at
FROM outbox_messages
WHERE status = 'pending' AND (next_attempt_at IS NULL OR next_attempt_at <= TIMESTAMPTZ '2026-11-15 00:00:00+00')
ORDER BY due_at, id LIMIT 200
"""

REQUEUE_STUCK_SQL = """
SELECT id, status AS old_status, 'pending' AS status, CAST(NULL AS TIMESTAMPTZ) AS next_attempt_at,
       COALESCE(last_error, '') || ' [recovery: stuck from ' || status || ']' AS last_error
FROM outbox_messages
WHERE (status = 'queued' AND queued_at < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 300 SECOND)
   OR (status = 'sending' AND queued_at < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 600 SECOND)
"""

USER_INBOX_SQL = """
SELECT user_id, CAST(pos AS INTEGER) AS pos, id, channel, subject, body, body_format, status, sent_at, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS pos FROM outbox_messages)
WHERE pos <= 50
"""

MESSAGE_REPORT_SQL = """
SELECT id, task_id, user_id, channel, status, attempts, last_error, created_at FROM outbox_messages
WHERE status IN ('dead', 'failed') OR last_error IS NOT NULL ORDER BY created_at DESC, id
"""

OUTBOX_STATUS_SUMMARY_SQL = """
SELECT channel, status, count(*) AS messages, CAST(sum(attempts) AS BIGINT) AS attempts,
       min(created_at) AS oldest_created_at, count_if(recipient_address IS NULL) AS no_address
FROM outbox_messages GROUP BY ALL
"""
