"""Per-value helpers for JSON request bodies, run inside Spark tasks.

Acceptance follows Python's ``json`` module: one RFC 8259 value with
surrounding white space, duplicate keys allowed (the last one wins), and the
bare words NaN, Infinity and -Infinity read as numbers.  Spark's own JSON
functions differ on exactly these points (they accept trailing text and
reject duplicate keys and NaN), hence a Python helper.
"""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections.abc import Iterator
from json.decoder import scanstring

_LONG_INTEGER = 4000  # digits; Python refuses to convert somewhat longer ones


def _integer(digits: str) -> int | float:
    return int(digits) if len(digits) <= _LONG_INTEGER else float(digits)


_SPACE = re.compile(r"[ \t\n\r]*")
_SCALAR = re.compile(r"(-?(?:0|[1-9]\d*))(\.\d+)?([eE][-+]?\d+)?|true|false|null|NaN|-?Infinity", re.ASCII)
_WORDS = {"true": True, "false": False, "null": None}


def parse_deep(text: str) -> object:
    """One JSON value of any nesting depth; raises ValueError where the text is not exactly one.

    Open arrays and objects are kept on a list instead of the call stack.
    """
    opened: list[tuple[list | dict, str | None]] = []
    at = _SPACE.match(text).end()
    key: str | None = None

    def read_key(i: int) -> tuple[str, int]:
        if text[i:i + 1] != '"':
            raise ValueError("an object key is missing")
        name, i = scanstring(text, i + 1, True)
        i = _SPACE.match(text, i).end()
        if text[i:i + 1] != ":":
            raise ValueError("a colon is missing")
        return name, _SPACE.match(text, i + 1).end()

    while True:
        c = text[at:at + 1]
        if c in ("[", "{") and c:
            inside: list | dict = [] if c == "[" else {}
            at = _SPACE.match(text, at + 1).end()
            if text[at:at + 1] != ("]" if c == "[" else "}"):
                opened.append((inside, key))
                key = None
                if c == "{":
                    key, at = read_key(at)
                continue
            value: object = inside
            at += 1
        elif c == '"':
            value, at = scanstring(text, at + 1, True)
        else:
            m = _SCALAR.match(text, at)
            if not m:
                raise ValueError("a value is missing")
            value = _WORDS[m[0]] if m[0] in _WORDS else _integer(m[0]) if m[1] and not m[2] and not m[3] else float(m[0])
            at = m.end()
        while True:  # put the value into what is open, and close what ends here
            at = _SPACE.match(text, at).end()
            if not opened:
                if at != len(text):
                    raise ValueError("text follows the value")
                return value
            inside, outer_key = opened[-1]
            if isinstance(inside, list):
                inside.append(value)
            else:
                inside[key] = value
            c = text[at:at + 1]
            if c == ",":
                at = _SPACE.match(text, at + 1).end()
                if isinstance(inside, dict):
                    key, at = read_key(at)
                break
            if c != ("]" if isinstance(inside, list) else "}"):
                raise ValueError("a comma or closing bracket is missing")
            opened.pop()
            value, key, at = inside, outer_key, at + 1


def decode_json(content: bytes | None) -> tuple[bool, str | None, object]:
    """``(accepted, text, value)`` for one body; text and value are None when rejected.

    Integers of any length and values of any nesting depth are accepted.
    """
    if content is None:
        return False, None, None
    try:
        text = bytes(content).decode("utf-8")
        try:
            value = json.loads(text, parse_int=_integer)
        except RecursionError:
            value = parse_deep(text)
    except ValueError:
        return False, None, None
    return True, text, value


def temperature_at(value: object, hour: int | None) -> float | None:
    """Element ``hour`` of ``hourly.temperature_2m`` when it is a finite number."""
    if hour is None or not isinstance(value, dict):
        return None
    hourly = value.get("hourly")
    if not isinstance(hourly, dict):
        return None
    series = hourly.get("temperature_2m")
    if not isinstance(series, list) or hour < 0 or hour >= len(series):
        return None
    v = series[hour]
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    try:
        f = float(v)
    except OverflowError:
        return None
    return f if math.isfinite(f) else None


def degrees_label(t: float | None) -> str | None:
    """``<shortest round-trip decimal> Degrees``."""
    return None if t is None else f"{t!r} Degrees"


def csv_rows(content: bytes | None) -> Iterator[list[str]]:
    """Lines of one CSV file as lists of fields, the header first.

    Quoted fields may hold doubled quotes and line breaks, and fields may have
    any length; lines may end in CRLF or LF; blank lines are skipped, and so
    is a byte-order mark at the start.
    """
    if content is None:
        return
    text = bytes(content).decode("utf-8-sig", errors="replace")
    csv.field_size_limit(max(len(text) + 1, csv.field_size_limit()))
    for row in csv.reader(io.StringIO(text, newline="")):
        if row and (len(row) > 1 or row[0].strip() != ""):
            yield row


def csv_records(content: bytes | None) -> list[dict[str, str | None]]:
    """Data lines of one CSV file as header-named text fields; empty fields are None."""
    rows = csv_rows(content)
    header = next(rows, [])
    return [{name: (row[i] if i < len(row) and row[i] != "" else None) for i, name in enumerate(header)} for row in rows]
