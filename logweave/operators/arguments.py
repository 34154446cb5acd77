"""Call arguments in full: every single value of a payload with the path that leads to it.

A payload is the inside of a JSON object, except that keys and values may also
be written without quotes.
"""

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\f\r"
_SPACE = re.compile(rf"[{_BLANKS}]*")
_QUOTED = re.compile(r'"(?:[^"\\]|\\.)*"', re.S)
_BARE_KEY = re.compile(r'[^",\[\]{}:]+')
_BARE_VALUE = re.compile(r'[^",\[\]{}]*')


class _Payload:
    """Reads one payload from left to right; ``ValueError`` if a part cannot be read."""

    def __init__(self, text: str):
        self.text, self.at = text, 0

    def _skip(self) -> str:
        """Pass over white space; the next character, or nothing at the end."""
        self.at = _SPACE.match(self.text, self.at).end()
        return self.text[self.at : self.at + 1]

    def _take(self, pattern: re.Pattern) -> str:
        found = pattern.match(self.text, self.at)
        if not found:
            raise ValueError(self.at)
        self.at = found.end()
        return found[0]

    def _quoted(self) -> str:
        text = json.loads(self._take(_QUOTED), strict=False)
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")  # half a pair has no UTF-8 form

    def _separated(self, end: str, read) -> None:
        if self._skip() != end:
            read()
            while self._skip() == ",":
                self.at += 1
                read()
        if self._skip() != end:
            raise ValueError(self.at)
        self.at += 1

    def members(self, end: str = "") -> dict:
        found = {}

        def member() -> None:
            key = self._quoted() if self._skip() == '"' else self._take(_BARE_KEY).strip(_BLANKS)
            if self._skip() != ":":
                raise ValueError(self.at)
            self.at += 1
            found[key] = self._value(may_be_empty=True)

        self._separated(end, member)
        return found

    def _value(self, may_be_empty: bool):
        first = self._skip()
        if first == '"':
            return self._quoted()
        if first == "{":
            self.at += 1
            return self.members("}")
        if first == "[":
            self.at += 1
            items: list = []
            self._separated("]", lambda: items.append(self._value(may_be_empty=False)))
            return dict(enumerate(items))
        text = self._take(_BARE_VALUE).strip(_BLANKS)
        if not text and not may_be_empty:
            raise ValueError(self.at)
        return None if text == "null" else text


def read_arguments(payload: str) -> list[tuple[str, str | None]] | None:
    """JSON Pointer and text of every single value of a payload, or None if any part of it cannot be read.

    Of a repeated key only the last one counts.  Quoted text has its escapes
    resolved, other text stays as written, and a bare ``null`` is None.  A payload
    nested deeper than Python can follow (some hundred levels) counts as unreadable.
    """
    try:
        open_ = [("", _Payload(payload).members())]
    except (ValueError, RecursionError):
        return None
    found = []
    while open_:
        path, value = open_.pop()
        if isinstance(value, dict):
            steps = ((str(key).replace("~", "~0").replace("/", "~1"), inner) for key, inner in value.items())
            open_ += [(f"{path}/{step}", inner) for step, inner in steps]
        else:
            found.append((path, value))
    return found


def with_full_arguments(calls: DataFrame, payload: str = "payload") -> DataFrame:
    """Replace ``payload`` by ``arguments``, an array of ``path`` and ``value``; NULL if it cannot be read."""

    def read(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda text: None if text is None else read_arguments(text))

    arguments = F.pandas_udf(read, "array<struct<path:string,value:string>>")(payload)
    return calls.select(*[c for c in calls.columns if c != payload], arguments.alias("arguments"))
