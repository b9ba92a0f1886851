"""A small, slow, independent JSON reader used as the expected-value side of
the decoding tests.

It accepts exactly one JSON object surrounded by optional JSON white space;
member names may be double-quoted, single-quoted or bare identifiers; a
repeated name keeps its last value. Values follow the JSON grammar.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

WS = " \t\r\n"
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_BARE = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")


class Bad(Exception):
    pass


class Raw:
    """A non-string scalar kept with its JSON text."""

    def __init__(self, text, kind):
        self.text = text
        self.kind = kind


def _ws(s, i):
    while i < len(s) and s[i] in WS:
        i += 1
    return i


def _string(s, i, quote):
    j = i + 1
    out = []
    while True:
        if j >= len(s):
            raise Bad("unterminated")
        c = s[j]
        if c == quote:
            return "".join(out), j + 1
        if c == "\\":
            if j + 1 >= len(s):
                raise Bad("escape")
            e = s[j + 1]
            if e == "u":
                hexd = s[j + 2:j + 6]
                if not re.fullmatch(r"[0-9a-fA-F]{4}", hexd):
                    raise Bad("u")
                code = int(hexd, 16)
                j += 6
                if 0xD800 <= code < 0xDC00 and s[j:j + 2] == "\\u":
                    low = int(s[j + 2:j + 6], 16)
                    if 0xDC00 <= low < 0xE000:
                        code = 0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)
                        j += 6
                out.append(chr(code))
                continue
            mapping = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f",
                       "n": "\n", "r": "\r", "t": "\t", "'": "'"}
            if e not in mapping:
                raise Bad("escape")
            out.append(mapping[e])
            j += 2
            continue
        if ord(c) < 0x20:
            raise Bad("control")
        out.append(c)
        j += 1


def _value(s, i):
    i = _ws(s, i)
    if i >= len(s):
        raise Bad("eof")
    c = s[i]
    if c == '"':
        return _string(s, i, '"')
    if c == "'":
        return _string(s, i, "'")
    if c == "{":
        obj, j = _object(s, i)
        return Raw(json.dumps(obj_to_py(obj), separators=(",", ":")), "object"), j
    if c == "[":
        j = i + 1
        items = []
        j = _ws(s, j)
        if j < len(s) and s[j] == "]":
            return Raw("[]", "array"), j + 1
        while True:
            v, j = _value(s, j)
            items.append(v)
            j = _ws(s, j)
            if j < len(s) and s[j] == ",":
                j += 1
                continue
            if j < len(s) and s[j] == "]":
                return Raw(json.dumps([to_py(x) for x in items], separators=(",", ":")),
                           "array"), j + 1
            raise Bad("array")
    for lit in ("true", "false", "null"):
        if s.startswith(lit, i):
            return (None if lit == "null" else Raw(lit, "bool")), i + len(lit)
    m = _NUMBER.match(s, i)
    if m:
        return Raw(m.group(0), "number"), m.end()
    raise Bad("value")


def to_py(v):
    if isinstance(v, Raw):
        return json.loads(v.text)
    return v


def obj_to_py(members):
    return {k: to_py(v) for k, v in members}


def _object(s, i):
    if s[i] != "{":
        raise Bad("object")
    j = _ws(s, i + 1)
    members = []
    if j < len(s) and s[j] == "}":
        return members, j + 1
    while True:
        j = _ws(s, j)
        if j >= len(s):
            raise Bad("eof")
        if s[j] in "\"'":
            name, j = _string(s, j, s[j])
        else:
            m = _BARE.match(s, j)
            if not m:
                raise Bad("name")
            name, j = m.group(0), m.end()
        j = _ws(s, j)
        if j >= len(s) or s[j] != ":":
            raise Bad("colon")
        v, j = _value(s, j + 1)
        members.append((name, v))
        j = _ws(s, j)
        if j < len(s) and s[j] == ",":
            j += 1
            continue
        if j < len(s) and s[j] == "}":
            return members, j + 1
        raise Bad("object end")


def parse_object(text):
    """List of (name, value) members, or None when ``text`` is not exactly
    one JSON object. Values: str, None, or Raw."""
    if text is None:
        return None
    try:
        i = _ws(text, 0)
        if i >= len(text) or text[i] != "{":
            return None
        members, j = _object(text, i)
        if _ws(text, j) != len(text):
            return None
        return members
    except (Bad, RecursionError, ValueError):
        return None


def field_text(members, name):
    """Text of the last member ``name``: string content or JSON text."""
    found = None
    present = False
    for k, v in members:
        if k == name:
            found, present = v, True
    if not present or found is None:
        return None
    return found.text if isinstance(found, Raw) else found


def whole_number(members, name):
    """The member as a whole number truncated toward zero, else None."""
    found = None
    for k, v in members:
        if k == name:
            found = v
    if found is None:
        return None
    if isinstance(found, Raw):
        if found.kind != "number":
            return None
        text = found.text
    else:
        text = found
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    n = int(d)
    if not -(2 ** 63) <= n < 2 ** 63:
        return None
    return n


def decode_hit(value):
    """(log_ts, clientip, response, agent) for a hit, or None for a reject."""
    members = parse_object(value)
    if members is None:
        return None
    return (field_text(members, "timestamp"), field_text(members, "clientip"),
            whole_number(members, "response"), field_text(members, "agent"))


def reject_reason(value):
    if value is None:
        return "null"
    if value.strip(WS) == "":
        return "empty"
    return "malformed"
