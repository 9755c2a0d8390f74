"""Raw event topics to the keyed event table: validate, decode, deduplicate, merge.

Records arrive as JSON text per topic. Validation and decoding parse each
value once into a variant and read typed fields from it, all inside
whole-stage code generation. Deduplication keeps the record with the highest
offset per (request_id, event_type).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import ids, jsontext, urls
from reelpulse.operators.keyed import latest_per_key
from reelpulse.plans.logs import request_path

# topic -> event_type stored in the event table
TOPIC_EVENT_TYPES = {"views": "view", "clicks": "click", "custom_events": "custom",
                     "recommendations": "recommendation"}
EVENT_TYPE_TOPICS = {v: k for k, v in TOPIC_EVENT_TYPES.items()}
RECOMMENDATION_ACTIONS = ("opened", "clicked", "dismissed")
# Largest custom payload, in characters of compact ASCII-escaped JSON.
PAYLOAD_MAX_SIZE = 8132

EVENT_COLUMNS = ("request_id", "event_type", "user_id", "client_time", "server_time", "film_id",
                 "progress_seconds", "element_id", "page", "custom_event_type", "rule_code",
                 "notification_message_id", "action", "payload")


# Top-level JSON fields any topic may carry.
FIELDS = ("request_id", "user_id", "timestamp", "server_timestamp", "film_id", "progress_seconds", "element_id",
          "page", "event_type", "payload", "rule_code", "notification_message_id", "action")


def _kind(name: str) -> Column:
    """Type name of a field as ``schema_of_variant`` spells it (NULL when absent, VOID for JSON null)."""
    return F.col(f"_k_{name}")


def _is(name: str, kind: str) -> Column:
    """True when the field holds that JSON type; scalars compare whole, containers by prefix."""
    k = _kind(name)
    return F.coalesce(k.startswith(kind + "<") | (k == kind) if kind in ("OBJECT", "ARRAY") else k == kind,
                      F.lit(False))


def _string(name: str) -> Column:
    """A JSON string field's text, NULL when absent or of another type."""
    return F.when(_is(name, "STRING"), F.try_variant_get(F.col(f"_f_{name}"), "$", "string"))


# ISO-8601 dates and times; the basic form without marks is rewritten first.
_BASIC_TIME = r"^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(\d{2}))"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def _time(name: str) -> Column:
    """A field's ISO-8601 time, NULL for other text that a cast would take, such as a bare hour or year."""
    value = F.regexp_replace(_string(name), _BASIC_TIME, "$1-$2-$3T$4:$5:$6")
    return F.when(value.rlike(_ISO_TIME), value.try_cast("timestamp"))


def _is_integer(name: str) -> Column:
    """True for a JSON integer of any size; a large one is told from a decimal by its text."""
    large = _kind(name).startswith("DECIMAL") & F.get_json_object("value", f"$.{name}").rlike("^-?[0-9]+$")
    return _is(name, "BIGINT") | F.coalesce(large, F.lit(False))


def _optional_uuid_ok(name: str) -> Column:
    return _kind(name).isNull() | (_kind(name) == "VOID") | ids.is_uuid(_string(name))


def reject_reason(topic: Column) -> Column:
    """The first failed acceptance check of a parsed record (see ``with_parsed``), or NULL when it passes."""
    payload = F.col("_f_payload")
    checks = [
        (~jsontext.is_object(F.col("_v")), "value is not a JSON object"),
        (~topic.isin(*TOPIC_EVENT_TYPES), "unknown topic"),
        (~ids.is_uuid(_string("request_id")), "request_id is not a UUID"),
        (~ids.is_uuid(_string("user_id")), "user_id is not a UUID"),
        (_kind("timestamp").isNull(), "timestamp is missing"),
        (_time("timestamp").isNull(), "timestamp is not an ISO-8601 time"),
        (_time("server_timestamp").isNull(), "server_timestamp is missing or not an ISO-8601 time"),
        ((topic == "views") & ~ids.is_uuid(_string("film_id")), "film_id is not a UUID"),
        ((topic == "views") & ~_is_integer("progress_seconds"), "progress_seconds is not an integer"),
        ((topic == "clicks") & ~_is("element_id", "STRING"), "element_id is not a string"),
        ((topic == "clicks") & ~_is("page", "STRING"), "page is not a string"),
        ((topic == "custom_events") & ~_is("event_type", "STRING"), "event_type is not a string"),
        ((topic == "custom_events") & ~_is("payload", "OBJECT"), "payload is not an object"),
        ((topic == "custom_events") & (jsontext.ascii_escaped_length(payload) > PAYLOAD_MAX_SIZE),
         "payload is too large"),
        ((topic == "recommendations") & F.coalesce(F.length(_string("rule_code")) == 0, F.lit(True)),
         "rule_code is missing or empty"),
        ((topic == "recommendations") & ~F.coalesce(_string("action").isin(*RECOMMENDATION_ACTIONS), F.lit(False)),
         "action is not opened, clicked or dismissed"),
        ((topic == "recommendations") & ~_optional_uuid_ok("notification_message_id"),
         "notification_message_id is not a UUID"),
        ((topic == "recommendations") & ~_optional_uuid_ok("film_id"), "film_id is not a UUID"),
    ]
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, reason) if expr is None else expr.when(failed, reason)
    return expr


def with_parsed(messages: DataFrame) -> DataFrame:
    """Records with the value parsed once into ``_v`` and every top-level field's variant and type name.

    The partition-id column is not deterministic, so Catalyst cannot push a
    later filter below this projection; without it the acceptance filter is
    rewritten in terms of ``value`` and the JSON is parsed again for every
    field it checks.
    """
    parsed = messages.withColumn("_v", jsontext.parse(F.col("value")))
    fields = [jsontext.field(F.col("_v"), n).alias(f"_f_{n}") for n in FIELDS]
    kinds = [F.schema_of_variant(jsontext.field(F.col("_v"), n)).alias(f"_k_{n}") for n in FIELDS]
    return parsed.select(*messages.columns, "_v", *fields, *kinds, F.spark_partition_id().alias("_parse_barrier"))


def validate_events(messages: DataFrame) -> DataFrame:
    """(msg_offset, topic, accepted, reject_reason) for every record, repeats included."""
    parsed = with_parsed(messages)
    return (parsed.withColumn("reject_reason", reject_reason(F.col("topic")))
            .select("msg_offset", "topic", F.col("reject_reason").isNull().alias("accepted"), "reject_reason"))


def checked_records(messages: DataFrame) -> DataFrame:
    """The verdict on every record, and key and value of the rejected ones, from one pass over the messages."""
    reason = F.col("reject_reason")
    return (with_parsed(messages).withColumn("reject_reason", reject_reason(F.col("topic")))
            .select("msg_offset", "topic", reason.isNull().alias("accepted"), "reject_reason",
                    *[F.when(reason.isNotNull(), F.col(c)).alias(c) for c in ("msg_key", "value")]))


def split_records(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records with their parsed fields, rejected records with topic, offset and reason)."""
    checked = with_parsed(messages).withColumn("reject_reason", reject_reason(F.col("topic")))
    accepted = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason", "_parse_barrier")
    rejected = (checked.filter(F.col("reject_reason").isNotNull())
                .select("topic", "msg_offset", "msg_key", "value", "reject_reason"))
    return accepted, rejected


def event_type_of(topic: Column) -> Column:
    event_type = F.lit(None).cast("string")
    for t, e in TOPIC_EVENT_TYPES.items():
        event_type = F.when(topic == t, e).otherwise(event_type)
    return event_type


def decode_accepted(accepted: DataFrame) -> DataFrame:
    """Wide event rows from accepted records; fields a topic lacks are NULL."""
    topic = F.col("topic")

    def on(*topics: str):
        return lambda c: F.when(topic.isin(*topics), c)

    return accepted.select(
        "msg_offset",
        _string("request_id").alias("request_id"),
        event_type_of(topic).alias("event_type"),
        _string("user_id").alias("user_id"),
        _time("timestamp").alias("client_time"),
        _time("server_timestamp").alias("server_time"),
        on("views", "recommendations")(_string("film_id")).alias("film_id"),
        on("views")(F.try_variant_get(F.col("_f_progress_seconds"), "$", "int")).alias("progress_seconds"),
        on("clicks")(_string("element_id")).alias("element_id"),
        on("clicks")(_string("page")).alias("page"),
        on("custom_events")(_string("event_type")).alias("custom_event_type"),
        on("recommendations")(_string("rule_code")).alias("rule_code"),
        on("recommendations")(_string("notification_message_id")).alias("notification_message_id"),
        on("recommendations")(_string("action")).alias("action"),
        on("custom_events")(F.to_json(F.col("_f_payload"))).alias("payload"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    accepted, _ = split_records(messages)
    return decode_accepted(accepted)


def dedup_events(decoded: DataFrame) -> DataFrame:
    """One row per (request_id, event_type): the highest msg_offset wins, all columns kept."""
    return latest_per_key(decoded, ["request_id", "event_type"], ["msg_offset"])


def load_error_report(messages: DataFrame, max_errors: int = 1000) -> DataFrame:
    checked = validate_events(messages)
    return (checked.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(~F.col("accepted")).alias("errors"))
            .withColumn("over_budget", F.col("errors") > max_errors))


def merge_events(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keyed replace: incoming rows win over stored rows with the same (request_id, event_type).

    Both inputs hold one row per key. Only the incoming keys are shuffled
    against the stored table; stored rows with other keys pass unchanged.
    """
    cols = [c for c in stored.columns if c in incoming.columns]
    kept = stored.join(incoming.select("request_id", "event_type"), ["request_id", "event_type"], "left_anti")
    return kept.select(*cols).unionByName(incoming.select(*cols))


def backfill_user_events(user_events: DataFrame, messages: DataFrame) -> DataFrame:
    latest = dedup_events(decode_events(messages)).drop("msg_offset")
    return merge_events(user_events.select(*EVENT_COLUMNS), latest.select(*EVENT_COLUMNS))


def reconcile_event_load(messages: DataFrame, user_events: DataFrame) -> DataFrame:
    """Per topic and day of arrival, how many records were rejected, repeated by a later one, loaded, or are missing.

    The newest record of each key keeps its topic and day through one
    aggregation; all other accepted records are repeats.
    """
    day = F.to_date("broker_time")
    checked = with_parsed(messages).withColumn("accepted", reject_reason(F.col("topic")).isNull())
    records = (checked.groupBy("topic", day.alias("day"))
               .agg(F.count(F.lit(1)).alias("records"), F.count_if("accepted").alias("accepted")))
    newest = (checked.filter("accepted")
              .select("msg_offset", "topic", day.alias("day"), _string("request_id").alias("request_id"), event_type_of(F.col("topic")).alias("event_type"))
              .groupBy("request_id", "event_type").agg(F.max_by(F.struct("topic", "day"), "msg_offset").alias("at")))
    stored = user_events.select("request_id", "event_type").distinct().withColumn("stored", F.lit(True))
    found = (newest.join(stored, ["request_id", "event_type"], "left").groupBy("at.topic", "at.day")
             .agg(F.count("stored").alias("loaded"), F.count_if(F.col("stored").isNull()).alias("missing")))
    n = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return records.join(found, ["topic", "day"], "left").select(
        "topic", "day", "records", (F.col("records") - F.col("accepted")).alias("rejected"),
        (F.col("accepted") - n("loaded") - n("missing")).alias("repeated"), n("loaded").alias("loaded"), n("missing").alias("missing"))


def encode_events(events: DataFrame) -> DataFrame:
    """Events back to topic messages: (request_id, event_type, topic, msg_key, value JSON)."""
    et = F.col("event_type")

    def iso(c: Column) -> Column:
        # the session time zone is UTC
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")

    def only(event_type: str, c: Column) -> Column:
        return F.when(et == event_type, c)

    topic = F.lit(None).cast("string")
    for e, t in EVENT_TYPE_TOPICS.items():
        topic = F.when(et == e, t).otherwise(topic)
    value = F.to_json(F.struct(
        F.col("request_id"), F.col("user_id"),
        iso(F.col("client_time")).alias("timestamp"), iso(F.col("server_time")).alias("server_timestamp"),
        F.when(et.isin("view", "recommendation"), F.col("film_id")).alias("film_id"),
        only("view", F.col("progress_seconds")).alias("progress_seconds"),
        only("click", F.col("element_id")).alias("element_id"),
        only("click", F.col("page")).alias("page"),
        only("custom", F.col("custom_event_type")).alias("event_type"),
        only("custom", F.try_parse_json(F.col("payload"))).alias("payload"),
        only("recommendation", F.col("rule_code")).alias("rule_code"),
        only("recommendation", F.col("notification_message_id")).alias("notification_message_id"),
        only("recommendation", F.col("action")).alias("action"),
    ))
    return events.select("request_id", "event_type", topic.alias("topic"), F.col("user_id").alias("msg_key"),
                         value.alias("value"))


CLICK_PATH = "/ugc/email/click"


def click_lines(lines: DataFrame) -> DataFrame:
    """The few raw log lines that can be tracking-link requests, so that the others need no parsing."""
    return lines.filter(F.contains("message", F.lit(CLICK_PATH)))


def email_clicks(access: DataFrame) -> DataFrame:
    """Tracking-link requests to clicked recommendation events with name-based request ids.

    ``access`` is the output of parse_access_logs. Repeated clicks of one link
    share the request id; the latest one is kept.
    """
    links = (access.filter((F.col("request_method") == "GET") & (F.col("status") == 200)
                           & (request_path(F.col("request_uri")) == CLICK_PATH))
             .withColumn("_q", urls.query_string(F.col("request_uri")))
             .select("log_offset", "event_time",
                     *[urls.raw_param(F.col("_q"), p).alias(f"_raw_{p}") for p in ("rule", "user", "run")]))

    decoded = (urls.decode_columns(links, {"rule_code": "_raw_rule", "user_id": "_raw_user", "run_id": "_raw_run"})
               .withColumn("run_id", F.coalesce("run_id", F.lit(""))))
    valid = decoded.filter((F.coalesce(F.length("rule_code"), F.lit(0)) > 0) & ids.is_loose_uuid(F.col("user_id")))
    events = valid.select(
        ids.url_uuid5(F.concat_ws(":", "rule_code", "run_id", "user_id")).alias("request_id"),
        "user_id", "rule_code", F.lit("clicked").alias("action"), F.col("event_time").alias("client_time"),
        "log_offset")
    return (latest_per_key(events, ["request_id"], ["client_time", "log_offset"])
            .select("request_id", "user_id", "rule_code", "action", "client_time"))
