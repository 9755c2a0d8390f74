"""Message templates compiled to Spark column expressions.

Supported constructs (anything else is rejected before a job runs):
``{{ path }}``, ``{{ path | default(path2) }}``, ``{{ path | default('text') }}``,
``{{ path | join(', ') }}`` and ``{% if path is defined %}...{% else %}...{% endif %}``,
where ``is defined and path`` also asks for a value that isn't empty, zero or false.
A path is ``user.<field>`` or ``params.<key>``. ``user`` fields are columns of
the recipient row; ``params`` is a ``map<string,string>`` column whose values
are JSON text, so lists can be joined. A NULL user field falls back to the
default. An undefined variable without a default marks the recipient's
``render_error`` and the message is skipped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(r"({{.*?}}|{%.*?%})", re.S)
_EXPR = re.compile(r"^\s*(user|params)\.(\w+)\s*(?:\|\s*(default|join)\((.*?)\))?\s*$")
_IF = re.compile(r"^\s*if\s+(user|params)\.(\w+)\s+is\s+defined(?:\s+and\s+(user|params)\.(\w+))?\s*$")


class TemplateError(ValueError):
    """The template uses a construct the compiler does not support."""


@dataclass
class Compiled:
    text: Column
    missing: Column


def _lookup(scope: str, name: str) -> tuple[Column, Column]:
    """(value text, is-defined flag) of a path."""
    if scope == "user":
        value = F.col(name).cast("string")
        return value, value.isNotNull()
    raw = F.col("params")[name]
    defined = F.map_contains_key(F.col("params"), F.lit(name))
    # JSON strings are shown without quotes; other JSON values as written
    shown = F.coalesce(F.get_json_object(F.concat(F.lit('{"v":'), raw, F.lit("}")), "$.v"), raw)
    return shown, defined


def _has_value(scope: str, name: str) -> Column:
    """Whether a path holds something: not missing, NULL, empty text, an empty list or object, zero or false."""
    value = F.col(name).cast("string") if scope == "user" else F.regexp_replace(F.col("params")[name], r"\s", "")
    return F.coalesce(~value.isin("", '""', "[]", "{}", "0", "0.0", "false", "null"), F.lit(False))


def _literal_or_path(arg: str) -> tuple[Column, Column]:
    arg = arg.strip()
    if len(arg) >= 2 and arg[0] == arg[-1] and arg[0] in "'\"":
        return F.lit(arg[1:-1]), F.lit(True)
    m = re.match(r"^(user|params)\.(\w+)$", arg)
    if not m:
        raise TemplateError(f"unsupported argument {arg!r}")
    return _lookup(m.group(1), m.group(2))


def _expression(body: str, escape: bool) -> tuple[Column, Column]:
    m = _EXPR.match(body)
    if not m:
        raise TemplateError(f"unsupported expression {{{{{body}}}}}")
    scope, name, filt, arg = m.groups()
    value, defined = _lookup(scope, name)
    # a user field always exists (it may be NULL); only a parameter key can be undefined
    missing = ~defined if scope == "params" else F.lit(False)
    if filt == "default":
        alt, alt_defined = _literal_or_path(arg)
        value = F.when(defined, value).otherwise(alt)
        missing = F.lit(False) if scope == "user" else ~defined & ~alt_defined
    elif filt == "join":
        sep = arg.strip()[1:-1] if arg.strip()[:1] in "'\"" else ", "
        items = F.from_json(F.col("params")[name], "array<string>") if scope == "params" else F.array(value)
        value = F.array_join(items, sep)
    if escape:
        value = html_escape(value)
    return value, missing


def html_escape(c: Column) -> Column:
    """Escape &, <, >, " and ' for HTML."""
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&#34;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def compile_template(source: str, escape: bool = False) -> Compiled:
    parts: list[Column] = []
    missing: list[Column] = []
    stack: list[dict] = []
    for piece in _TOKEN.split(source):
        if not piece:
            continue
        target = stack[-1]["branch"] if stack else parts
        if piece.startswith("{{"):
            value, miss = _expression(piece[2:-2], escape)
            target.append(value)
            missing.append(miss if not stack else miss & stack[-1]["active"])
        elif piece.startswith("{%"):
            stmt = piece[2:-2].strip()
            m = _IF.match(stmt)
            if m:
                _, defined = _lookup(m.group(1), m.group(2))
                if m.group(3):
                    defined = defined & _has_value(m.group(3), m.group(4))
                stack.append({"cond": defined, "then": [], "else": [], "branch": None, "active": defined})
                stack[-1]["branch"] = stack[-1]["then"]
            elif stmt == "else" and stack:
                stack[-1]["branch"] = stack[-1]["else"]
                stack[-1]["active"] = ~stack[-1]["cond"]
            elif stmt == "endif" and stack:
                block = stack.pop()
                then = F.concat(*block["then"]) if block["then"] else F.lit("")
                other = F.concat(*block["else"]) if block["else"] else F.lit("")
                (stack[-1]["branch"] if stack else parts).append(F.when(block["cond"], then).otherwise(other))
            else:
                raise TemplateError(f"unsupported statement {{% {stmt} %}}")
        else:
            target.append(F.lit(piece))
    if stack:
        raise TemplateError("unclosed if block")
    text = F.concat(*[F.coalesce(p, F.lit("")) for p in parts]) if parts else F.lit("")
    any_missing = F.lit(False)
    for m in missing:
        any_missing = any_missing | F.coalesce(m, F.lit(False))
    return Compiled(text, any_missing)
