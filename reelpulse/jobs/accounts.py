"""Jobs over accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import times
from reelpulse.plans import accounts
from reelpulse.sources.store import replace_stored
from reelpulse.sources.tables import Tables

AS_OF = times.DEFAULT_AS_OF


def _records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return Tables(spark, folder).account_records.filter(F.col("kind") == kind)


def validate_users(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.validate_users(Tables(spark, folder).app_users)


def segment_cohort(spark: SparkSession, folder: str, segment: str = "female_25-34_RU") -> DataFrame:
    return accounts.segment_cohort(Tables(spark, folder).app_users, segment)


def sample_rows(spark: SparkSession, folder: str, n: int = 100, seed: int = 1) -> DataFrame:
    return accounts.sample_rows(Tables(spark, folder).app_users.select("id", "login"), n, seed)


def user_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's role names; the roles in use are those that any account holds."""
    held = _records(spark, folder, "role").select("user_id", F.col("role").alias("role_id"))
    roles = held.select(F.col("role_id").alias("id"), F.col("role_id").alias("name")).distinct()
    return accounts.user_roles(Tables(spark, folder).app_users, held, roles)


def effective_permissions(spark: SparkSession, folder: str, role: str = "admin") -> DataFrame:
    return accounts.effective_permissions(user_roles(spark, folder), role)


def login_history(spark: SparkSession, folder: str, limit: int = 20, offset: int = 0) -> DataFrame:
    """Store all logins in one folder per year, and return a page of each account's, newest first."""
    logins = (_records(spark, folder, "login").select("id", "user_id", "user_agent", "ip_address", "created_at")
              .withColumn("year", F.year("created_at")))
    return accounts.login_history(replace_stored(logins, "logins", partition_by=["year"]), limit, offset)


def live_sessions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Sessions open at ``as_of``, by the sessions and logouts recorded until then."""
    until = F.col("created_at") <= times.ts(as_of)
    sessions = _records(spark, folder, "session").filter(until).select("id", "user_id", "user_agent", "created_at", "expires_at")
    logouts = (_records(spark, folder, "logout").filter(until)
               .select("user_id", F.col("session_id").alias("token_id"), F.col("created_at").alias("logged_out_at")))
    return accounts.live_sessions(sessions, logouts, as_of)


def resolve_identities(spark: SparkSession, folder: str, as_of="2026-07-01 00:00:00") -> DataFrame:
    """What a sign-in with each provider identity on record leads to, given the links made until ``as_of``."""
    identity = ["provider", "provider_user_id"]
    known = _records(spark, folder, "link").dropna(subset=identity)
    links = known.filter(F.col("created_at") <= times.ts(as_of)).select("user_id", *identity)
    return accounts.resolve_identities(known.select(*identity, "provider_email").distinct(), links, Tables(spark, folder).app_users)
