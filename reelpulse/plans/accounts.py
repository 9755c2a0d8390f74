"""Accounts: registration checks, roles, permissions, sessions, identities and sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import times
from reelpulse.operators.keyed import number_within
from reelpulse.sources.store import materialize

LOGIN_MIN, LOGIN_MAX = 3, 255
AGE_MIN, AGE_MAX = 0, 150
GENDER_MAX = 16


def field_reject_reason() -> Column:
    login_len = F.length("login")
    return (F.when(F.col("login").isNull() | (login_len < LOGIN_MIN) | (login_len > LOGIN_MAX),
                   "login must have 3 to 255 characters")
            .when(F.col("age").isNotNull() & ~F.col("age").between(AGE_MIN, AGE_MAX), "age must be 0 to 150")
            .when(F.col("country").isNotNull() & (F.length("country") != 2), "country must have 2 characters")
            .when(F.col("gender").isNotNull() & (F.length("gender") > GENDER_MAX),
                  "gender must have at most 16 characters"))


def validate_users(users: DataFrame) -> DataFrame:
    """Accept each registration, in (created_at, id) order, unless a field rule fails or an earlier
    accepted record has the same login or the same non-NULL email.

    Acceptance can chain: a record blocked by its login frees its email. Each
    round accepts the records that come first among the remaining ones for both
    their login and their email, and rejects those that share either with them.
    The first record of all is always among them, so the rounds end when every
    record is settled, however long the chains are.
    """
    base = users.select("id", "login", "email", "age", "country", "gender", "created_at") \
        .withColumn("field_reason", field_reject_reason())
    remaining = materialize(base.filter(F.col("field_reason").isNull())
                            .select("id", "login", "email", F.struct("created_at", "id").alias("turn")))
    accepted = []
    while not remaining.isEmpty():
        by_login = remaining.groupBy("login").agg(F.min("turn").alias("login_turn"))
        by_email = remaining.filter(F.col("email").isNotNull()).groupBy("email").agg(F.min("turn").alias("email_turn"))
        first = materialize(remaining.join(by_login, "login").join(by_email, "email", "left")
                            .filter((F.col("turn") == F.col("login_turn")) & F.coalesce(F.col("turn") == F.col("email_turn"), F.lit(True)))
                            .select("id", "login", "email"))
        accepted.append(first.select("id"))
        remaining = materialize(remaining.join(first.select("login"), "login", "left_anti")
                                .join(first.select("email"), "email", "left_anti").select("id", "login", "email", "turn"))
    settled = reduce(DataFrame.unionByName, accepted, base.select("id").limit(0)).withColumn("_accepted", F.lit(True))
    reason = F.coalesce(F.col("field_reason"), F.when(F.col("_accepted").isNull(), "login or email already registered"))
    return (base.join(settled, "id", "left")
            .select("id", reason.isNull().alias("accepted"), reason.alias("reject_reason")))


def parse_segment(segment: str) -> tuple[str, int, int | None, str]:
    """``gender_lo-hi_country`` (or ``55+``) into its parts; hi None means no upper bound."""
    gender, rest = segment.split("_", 1)
    band, country = rest.rsplit("_", 1)
    if band.endswith("+"):
        return gender, int(band[:-1]), None, country
    lo, hi = band.split("-")
    return gender, int(lo), int(hi), country


def segment_cohort(users: DataFrame, segment: str = "female_25-34_RU") -> DataFrame:
    gender, lo, hi, country = parse_segment(segment)
    age_ok = F.col("age") >= lo if hi is None else F.col("age").between(lo, hi)
    return (users.filter((F.col("gender") == gender) & (F.col("country") == country) & age_ok)
            .select("id", "gender", "age", "country"))


def sample_rows(df: DataFrame, n: int = 100, seed: int = 1, key: str = "id") -> DataFrame:
    """``n`` rows (all when fewer) chosen by a seeded hash of the key: same seed, same rows."""
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(n)


def user_roles(users: DataFrame, assignments: DataFrame, roles: DataFrame) -> DataFrame:
    """Each user's sorted role names; an assignment to a removed role is gone with it."""
    names = (assignments.join(roles.select(F.col("id").alias("role_id"), F.col("name")), "role_id")
             .groupBy("user_id").agg(F.array_sort(F.collect_set("name")).alias("roles")))
    return (users.select(F.col("id").alias("user_id"), "is_superuser").join(names, "user_id", "left")
            .select("user_id", "is_superuser", F.coalesce("roles", F.lit([]).cast("array<string>")).alias("roles")))


def effective_permissions(user_roles_df: DataFrame, role: str = "admin") -> DataFrame:
    return user_roles_df.select("user_id", (F.col("is_superuser") | F.array_contains("roles", role)).alias("allowed"))


def login_history(logins: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """A user's logins newest first, with positions; the page is (offset, offset + limit]."""
    ranked = number_within(logins, ["user_id"], [F.col("created_at").desc(), F.col("id").asc()], total="total")
    return (ranked.filter((F.col("pos") > offset) & (F.col("pos") <= offset + limit))
            .withColumn("year", F.year("created_at")))


def live_sessions(tokens: DataFrame, logouts: DataFrame, as_of=times.DEFAULT_AS_OF) -> DataFrame:
    """Unexpired sessions minus single-device logouts and all-device logouts after they began.

    ``logouts``: (user_id, token_id or NULL for all devices, logged_out_at).
    """
    alive = tokens.filter(F.col("expires_at") > times.ts(as_of))
    single = logouts.filter(F.col("token_id").isNotNull()).select("user_id", F.col("token_id").alias("id"))
    everywhere = (logouts.filter(F.col("token_id").isNull()).groupBy("user_id")
                  .agg(F.max("logged_out_at").alias("_all_out")))
    return (alive.join(single, ["user_id", "id"], "left_anti").join(everywhere, "user_id", "left")
            .filter(F.col("_all_out").isNull() | (F.col("_all_out") <= F.col("created_at")))
            .drop("_all_out"))


def resolve_identities(logins: DataFrame, links: DataFrame, users: DataFrame) -> DataFrame:
    """External sign-ins (provider, provider_user_id, provider_email) to: linked user, link required, or new.

    A NULL provider email never matches an account.
    """
    linked = links.groupBy("provider", "provider_user_id").agg(F.min("user_id").alias("linked_user"))
    by_email = users.filter(F.col("email").isNotNull()).groupBy(F.col("email").alias("_email")) \
        .agg(F.min("id").alias("email_user"))
    out = (logins.join(linked, ["provider", "provider_user_id"], "left")
           .join(by_email, F.col("provider_email") == F.col("_email"), "left"))
    outcome = (F.when(F.col("linked_user").isNotNull(), "linked")
               .when(F.col("email_user").isNotNull(), "link_required").otherwise("new_user"))
    return out.select("provider", "provider_user_id", "provider_email", outcome.alias("outcome"),
                      F.coalesce("linked_user", "email_user").alias("user_id"))


def account_access_review(users: DataFrame, records: DataFrame, as_of=times.DEFAULT_AS_OF, admin: str = "admin") -> DataFrame:
    """Every account's roles, admin right, live sessions, last login and linked providers at ``as_of``.

    A session ends when it expires, when its own device logs out, or when the
    user logs out everywhere after it began.
    """
    kind = F.col("kind")
    known = records.filter(~kind.isin("login", "session", "logout") | (F.col("created_at") <= times.ts(as_of)))
    everywhere = (kind == "logout") & F.col("session_id").isNull()
    per_user = known.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.when(kind == "role", F.col("role")))).alias("roles"),
        F.max(F.when(kind == "login", F.col("created_at"))).alias("last_login_at"),
        F.array_sort(F.collect_set(F.when(kind == "link", F.col("provider")))).alias("providers"),
        F.max(F.when(everywhere, F.col("created_at"))).alias("all_out_at"))
    ended = known.filter((kind == "logout") & F.col("session_id").isNotNull()).select("user_id", F.col("session_id").alias("id"))
    live = (known.filter((kind == "session") & (F.col("expires_at") > times.ts(as_of))).select("user_id", "id", "created_at")
            .join(ended, ["user_id", "id"], "left_anti").join(per_user.select("user_id", "all_out_at"), "user_id")
            .filter(F.col("all_out_at").isNull() | (F.col("created_at") > F.col("all_out_at")))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("live_sessions")))
    none = F.array().cast("array<string>")
    return (users.select(F.col("id").alias("user_id"), "is_superuser").join(per_user, "user_id", "left").join(live, "user_id", "left")
            .select("user_id", F.coalesce("roles", none).alias("roles"),
                    (F.coalesce("is_superuser", F.lit(False)) | F.coalesce(F.array_contains("roles", admin), F.lit(False))).alias("is_admin"),
                    F.coalesce("live_sessions", F.lit(0)).cast("bigint").alias("live_sessions"), "last_login_at",
                    F.coalesce("providers", none).alias("providers")))


# Reference SQL (DuckDB) at the default time.
ACCOUNT_ACCESS_REVIEW_SQL = """
WITH r AS (SELECT * FROM account_records
           WHERE kind NOT IN ('login', 'session', 'logout') OR created_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00')
SELECT u.id AS user_id,
       coalesce((SELECT list_sort(list(DISTINCT role)) FROM r WHERE r.user_id = u.id AND kind = 'role' AND role IS NOT NULL), []) AS roles,
       u.is_superuser OR EXISTS (FROM r WHERE r.user_id = u.id AND kind = 'role' AND role = 'admin') AS is_admin,
       (SELECT count(*) FROM r s WHERE s.user_id = u.id AND s.kind = 'session' AND s.expires_at > TIMESTAMPTZ '2026-12-01 00:00:00+00'
          AND NOT EXISTS (FROM r o WHERE o.kind = 'logout' AND o.user_id = s.user_id
                          AND (o.session_id = s.id OR (o.session_id IS NULL AND s.created_at <= o.created_at)))) AS live_sessions,
       (SELECT max(created_at) FROM r WHERE r.user_id = u.id AND kind = 'login') AS last_login_at,
       coalesce((SELECT list_sort(list(DISTINCT provider)) FROM r WHERE r.user_id = u.id AND kind = 'link' AND provider IS NOT NULL), []) AS providers
FROM app_users u
"""

# Reference SQL (DuckDB) for the default cohort.
SEGMENT_COHORT_SQL = """
SELECT id, gender, age, country FROM app_users
WHERE gender = 'female' AND country = 'RU' AND age BETWEEN 25 AND 34
"""
