"""Plain-Python replays of the sequential operators, used as independent checks."""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote_plus

UUID_RE = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
TOPICS = {"views": "view", "clicks": "click", "custom_events": "custom", "recommendations": "recommendation"}


def _is_uuid(v) -> bool:
    return isinstance(v, str) and bool(UUID_RE.match(v))


def _iso(v):
    if not isinstance(v, str):
        return None
    try:
        dt = datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def accept_record(topic: str, value: str) -> bool:
    try:
        o = json.loads(value)
    except (ValueError, TypeError):
        return False
    if not isinstance(o, dict) or topic not in TOPICS:
        return False
    if not (_is_uuid(o.get("request_id")) and _is_uuid(o.get("user_id"))):
        return False
    if _iso(o.get("timestamp")) is None or _iso(o.get("server_timestamp")) is None:
        return False
    if topic == "views":
        p = o.get("progress_seconds")
        return _is_uuid(o.get("film_id")) and isinstance(p, int) and not isinstance(p, bool)
    if topic == "clicks":
        return isinstance(o.get("element_id"), str) and isinstance(o.get("page"), str)
    if topic == "custom_events":
        p = o.get("payload")
        return (isinstance(o.get("event_type"), str) and isinstance(p, dict)
                and len(json.dumps(p, separators=(",", ":"))) <= 8132)
    rc = o.get("rule_code")
    return (isinstance(rc, str) and rc != "" and o.get("action") in ("opened", "clicked", "dismissed")
            and (o.get("notification_message_id") is None or _is_uuid(o.get("notification_message_id")))
            and (o.get("film_id") is None or _is_uuid(o.get("film_id"))))


def decode_record(offset: int, topic: str, value: str) -> dict:
    o = json.loads(value)
    et = TOPICS[topic]
    return {"msg_offset": offset, "request_id": o["request_id"], "event_type": et, "user_id": o["user_id"],
            "client_time": _iso(o["timestamp"]), "server_time": _iso(o["server_timestamp"]),
            "film_id": o.get("film_id") if topic in ("views", "recommendations") else None,
            "progress_seconds": o.get("progress_seconds") if topic == "views" else None}


def dedup(decoded: list[dict]) -> dict:
    best = {}
    for r in decoded:
        k = (r["request_id"], r["event_type"])
        if k not in best or r["msg_offset"] > best[k]["msg_offset"]:
            best[k] = r
    return best


def replay_reviews(changes: list[dict]) -> tuple[dict, dict]:
    """(live reviews by id, live votes by (review_id, user_id)) from review and vote changes."""
    rows = {r["change_id"]: r for r in changes if r["entity"] in ("review", "review_vote")}
    ordered = sorted(rows.values(), key=lambda r: (r["changed_at"], r["change_id"]))
    reviews: dict[str, dict] = {}
    pair_live: dict[tuple, str] = {}
    votes: dict[tuple, int] = {}
    owner: dict[str, tuple] = {}
    for r in ordered:
        if r["entity"] == "review" and r["op"] == "create" and r["review_id"] not in owner:
            owner[r["review_id"]] = (r["user_id"], r["film_id"])
    def blank(t) -> bool:
        return t is None or str(t).strip() == ""

    for r in ordered:
        rid = r["review_id"]
        if rid is None:
            continue
        if r["entity"] == "review":
            cur = reviews.get(rid)
            if r["op"] == "create":
                key = (r["user_id"], r["film_id"])
                if r["film_id"] is None or key in pair_live or (cur and cur["live"]) or blank(r["text"]) or (
                        r["title"] is not None and len(r["title"]) > 255):
                    continue
                reviews[rid] = {"user_id": r["user_id"], "film_id": r["film_id"], "title": r["title"],
                                "text": r["text"], "created_at": r["changed_at"], "updated_at": r["changed_at"],
                                "live": True}
                pair_live[key] = rid
            elif r["op"] in ("patch", "delete"):
                if not cur or not cur["live"] or cur["user_id"] != r["user_id"]:
                    continue
                if r["op"] == "patch":
                    if r["text"] is not None and blank(r["text"]):
                        continue
                    if r["title"] is not None and len(r["title"]) > 255:
                        continue
                    if r["title"] is not None:
                        cur["title"] = r["title"]
                    if r["text"] is not None:
                        cur["text"] = r["text"]
                    cur["updated_at"] = r["changed_at"]
                else:
                    cur["live"] = False
                    cur["updated_at"] = r["changed_at"]
                    pair_live.pop((cur["user_id"], cur["film_id"]), None)
                    for k in [k for k in votes if k[0] == rid]:
                        votes.pop(k)
        else:
            k = (rid, r["user_id"])
            if r["op"] == "put":
                cur = reviews.get(rid)
                if r["score"] in (1, -1) and cur and cur["live"]:
                    votes[k] = r["score"]
            elif r["op"] == "delete":
                votes.pop(k, None)
    return {k: v for k, v in reviews.items() if v["live"]}, votes


def validate_users(users: list[dict]) -> dict:
    out = {}
    logins, emails = set(), set()
    for u in sorted(users, key=lambda u: (u["created_at"], u["id"])):
        login = u["login"] or ""
        bad = (not 3 <= len(login) <= 255 or (u["age"] is not None and not 0 <= u["age"] <= 150)
               or (u["country"] is not None and len(u["country"]) != 2)
               or (u["gender"] is not None and len(u["gender"]) > 16))
        dup = login in logins or (u["email"] is not None and u["email"] in emails)
        ok = not bad and not dup
        if ok:
            logins.add(login)
            if u["email"] is not None:
                emails.add(u["email"])
        out[u["id"]] = ok
    return out


def rate_flags(hits: list[dict], limit: int = 20, period: int = 60) -> dict:
    by_key = defaultdict(list)
    for h in hits:
        by_key[(h["path"], h["remote_addr"])].append(h)
    out = {}
    for rows in by_key.values():
        rows.sort(key=lambda h: (h["event_time"], h["log_offset"]))
        opened, n = None, 0
        for h in rows:
            if opened is None or h["event_time"] >= opened + timedelta(seconds=period):
                opened, n = h["event_time"], 0
            n += 1
            out[h["log_offset"]] = n > limit
    return out


def email_click_ids(access: list[dict]) -> dict:
    """request_id -> (user, rule, latest time) for tracking-link lines."""
    out = {}
    for a in sorted(access, key=lambda a: (a["event_time"], a["log_offset"])):
        uri = a["request_uri"]
        if a["request_method"] != "GET" or a["status"] != 200 or uri.split("?", 1)[0] != "/ugc/email/click":
            continue
        q = uri.split("?", 1)[1] if "?" in uri else ""
        params = {}
        for part in q.split("&"):
            k, _, v = part.partition("=")
            params.setdefault(k, unquote_plus(v, errors="replace"))
        rule, user, run = params.get("rule"), params.get("user"), params.get("run", "")
        if not rule:
            continue
        try:
            uuid.UUID(user)
        except (TypeError, ValueError):
            continue
        rid = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{rule}:{run}:{user}"))
        out[rid] = (user, rule, a["event_time"])
    return out


def live_pairs(changes: list[dict], entity: str, set_op: str) -> set:
    """Live (user_id, film_id) pairs after replaying set/delete changes of one entity."""
    rows = {r["change_id"]: r for r in changes if r["entity"] == entity}
    live = set()
    for r in sorted(rows.values(), key=lambda r: (r["changed_at"], r["change_id"])):
        key = (r["user_id"], r["film_id"])
        if r["op"] == "delete":
            live.discard(key)
        elif r["op"] == set_op and (set_op != "put" or (r["score"] is not None and 0 <= r["score"] <= 10)):
            live.add(key)
    return live
