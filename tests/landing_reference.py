"""A plain-Python decoder of landing payloads, used as a brute-force reference."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

_SPACE = " \t\r\n"
_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def decode(payload: str) -> tuple[str, list[dict | None]]:
    """The layout and the elements; None stands for array elements that aren't objects."""
    body = payload.strip(_SPACE)
    if body.startswith("[") and body.endswith("]"):
        try:
            value = json.loads(payload)
        except ValueError:
            value = None
        if isinstance(value, list):
            return "array", [e if isinstance(e, dict) else None for e in value]
    lines = [line.strip(_SPACE) for line in payload.split("\n")]
    lines = [line for line in lines if line]
    objects = []
    for line in lines:
        if not (line.startswith("{") and line.endswith("}")):
            return "invalid", []
        try:
            value = json.loads(line)
        except ValueError:
            return "invalid", []
        if not isinstance(value, dict):
            return "invalid", []
        objects.append(value)
    return ("lines", objects) if objects else ("invalid", [])


def temperature(value) -> float | None:
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        text = value.strip()
        if text == "NaN":
            return math.nan
        return float(text) if _NUMBER.fullmatch(text) else None
    return None


def reading_time(value) -> dt.datetime | None:
    if not isinstance(value, str) or not _TIME.fullmatch(value):
        return None
    try:
        return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def is_normal(t: float | None) -> bool:
    return t is not None and not math.isnan(t) and t < 100
