"""Plain-Python statements of the raw-input rules, row by row, used as
brute-force statements for the Spark jobs on the test tables."""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import types as T

from clicklake.schemas import MESSAGE_SCHEMA


def fits(v, t) -> bool:
    if v is None:
        return True
    if isinstance(t, T.StructType):
        return isinstance(v, dict) and all(fits(v.get(f.name), f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return isinstance(v, list) and all(fits(e, t.elementType) for e in v)
    if isinstance(t, T.MapType):
        return isinstance(v, dict) and all(fits(e, t.valueType) for e in v.values())
    if isinstance(t, T.StringType):
        return not isinstance(v, (dict, list))
    if isinstance(t, T.BooleanType):
        return isinstance(v, bool)
    if isinstance(t, (T.IntegerType, T.LongType)):
        return isinstance(v, int) and not isinstance(v, bool)
    if isinstance(t, T.DoubleType):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    raise TypeError(t)


def outcome(line: str | None):
    """(outcome, payload dict or None)."""
    if line is None or line.strip() == "":
        return "empty", None
    try:
        env = json.loads(line)
    except ValueError:
        return "bad_envelope", None
    if not isinstance(env, dict):
        return "bad_envelope", None
    m = env.get("message")
    if m is None:
        return "no_message", None
    if isinstance(m, str):
        try:
            m = json.loads(m)
        except ValueError:
            return "bad_payload", None
    if not isinstance(m, dict):
        return "bad_payload", None
    return ("ok" if fits(m, MESSAGE_SCHEMA) else "bad_type"), m


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def summary(m: dict, event_date: str) -> tuple:
    exps = _get(m, "event_common", "experiments")
    extra = _get(m, "page", "extra")
    return (
        _get(m, "logger", "request_id"), _get(m, "logger", "uid"), _get(m, "logger", "device_id"),
        _get(m, "logger", "platform"), _get(m, "event_common", "timestamp"), m.get("event_type"),
        m.get("action_type"), m.get("session_id"), m.get("duration"), _get(m, "page", "object_id"),
        _get(m, "module", "object_id"), _get(m, "module", "list_index"), _get(m, "item", "object_id"),
        len(exps) if isinstance(exps, list) else None,
        _text(_get(m, "completion", "page_attr", "CategoryID")),
        _get(m, "completion", "module_attr", "CategoryID"),
        _get(m, "completion", "ip_country_code"), _get(m, "completion", "login_status"),
        len(extra) if isinstance(extra, dict) else None,
        event_date,
    )


def unwrap(line: str | None):
    try:
        env = json.loads(line)
    except (ValueError, TypeError):
        return None
    if not isinstance(env, dict):
        return None
    m = env.get("message")
    if isinstance(m, str):
        return m
    if isinstance(m, dict):
        return json.dumps(m, separators=(",", ":"), ensure_ascii=False)
    return None


def json_type(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, int):
        return "integer"
    return "decimal"


def field_paths(m: dict) -> set[tuple[str, str]]:
    seen = set()

    def walk(v, path):
        if isinstance(v, dict):
            for k, c in v.items():
                p = f"{path}.{k}" if path else k
                seen.add((p, json_type(c)))
                walk(c, p)
        elif isinstance(v, list):
            for c in v:
                seen.add((path + "[]", json_type(c)))
                walk(c, path + "[]")

    walk(m, "")
    return seen


def payload_object(line: str | None):
    try:
        env = json.loads(line)
    except (ValueError, TypeError):
        return None
    if not isinstance(env, dict):
        return None
    m = env.get("message")
    if isinstance(m, str):
        try:
            m = json.loads(m)
        except ValueError:
            return None
    return m if isinstance(m, dict) else None


def notification_keys(body: str | None) -> list[str]:
    try:
        b = json.loads(body)
    except (ValueError, TypeError):
        return []
    recs = b.get("Records") if isinstance(b, dict) else None
    if not isinstance(recs, list):
        return []
    out = []
    for r in recs:
        key = _get(r, "s3", "object", "key")
        if key is None:
            continue
        key = key if isinstance(key, str) else json.dumps(key)
        if "hive" in key:
            continue
        out.append(unquote(key))
    return out


def alarm(value: bytes | None):
    if value is None:
        return None
    try:
        v = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(v, dict):
        return None

    def text(x):
        if x is None or isinstance(x, str):
            return x
        return json.dumps(x, separators=(",", ":"))

    return tuple(text(v.get(k)) for k in ("id", "alarm_id", "trck_id"))
