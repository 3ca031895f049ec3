"""The one per-row helper that runs on executors: a tolerant HTML page reader.

``page_fields`` parses a page once with the standard library's HTML parser
(script and style content stay text; entities are decoded) and returns the
four fields the page jobs need.  ``parse_pages`` wraps it as an Arrow-batched
pandas UDF, so Spark ships pages to Python in columnar batches, not row by
row.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Class names and labels of the film pages: the cast links, the budget value,
# and the budget label in English, then in Spanish.
CAST_CLASS = "cast-name"
VALUE_CLASS = "detail-value"
BUDGET_LABELS = ("Budget", "Presupuesto")
DOLLAR_AMOUNT = re.compile(r"\$[0-9,]*[0-9][0-9,]*")

PAGE_FIELDS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("cast", T.ArrayType(T.StringType())),
    T.StructField("budget", T.LongType()),
])


def _classes(attrs: list[tuple[str, str | None]]) -> list[str]:
    for name, value in attrs:
        if name == "class" and value:
            return value.split()
    return []


class _PageReader(HTMLParser):
    def __init__(self, cast_class: str, value_class: str) -> None:
        super().__init__(convert_charrefs=True)
        self.cast_class, self.value_class = cast_class, value_class
        self.title: str | None = None
        self.description: str | None = None
        self.cast: list[str] = []
        self.texts: list[tuple[int, str]] = []
        self.spans: list[tuple[int, list[str]]] = []
        self._title_parts: list[str] | None = None
        self._cast_parts: list[str] | None = None
        self._open_spans: list[list[str]] = []
        self._events = 0

    def end_cast(self) -> None:
        if self._cast_parts is not None:
            self.cast.append("".join(self._cast_parts).strip())
            self._cast_parts = None

    def handle_starttag(self, tag, attrs):
        self._events += 1
        if tag == "title" and self.title is None and self._title_parts is None:
            self._title_parts = []
        elif tag == "meta" and self.description is None:
            d = dict(attrs)
            if d.get("name") == "description" and d.get("content") is not None:
                self.description = d["content"]
        elif tag == "a":
            # Links don't nest: a new one closes the one still open.
            self.end_cast()
            if self.cast_class in _classes(attrs):
                self._cast_parts = []
        if tag == "span":
            parts: list[str] = []
            if self.value_class in _classes(attrs):
                self.spans.append((self._events, parts))
            self._open_spans.append(parts)

    def handle_startendtag(self, tag, attrs):
        self._events += 1
        if tag == "meta" and self.description is None:
            d = dict(attrs)
            if d.get("name") == "description" and d.get("content") is not None:
                self.description = d["content"]

    def handle_endtag(self, tag):
        self._events += 1
        if tag == "title" and self._title_parts is not None and self.title is None:
            self.title = "".join(self._title_parts)
            self._title_parts = None
        elif tag == "a":
            self.end_cast()
        elif tag == "span" and self._open_spans:
            self._open_spans.pop()

    def handle_data(self, data):
        self._events += 1
        self.texts.append((self._events, data))
        if self._title_parts is not None:
            self._title_parts.append(data)
        if self._cast_parts is not None:
            self._cast_parts.append(data)
        for parts in self._open_spans:
            parts.append(data)

    def budget(self, labels: tuple[str, ...]) -> int | None:
        for label in labels:
            at = next((i for i, text in self.texts if text == label), None)
            if at is None:
                continue
            span = next((parts for i, parts in self.spans if i > at), None)
            if span is None:
                return None
            amount = "".join(span).split(" ", 1)[0]
            if not DOLLAR_AMOUNT.fullmatch(amount):
                return None
            number = int(amount[1:].replace(",", ""))
            return number if number < 1 << 63 else None
        return None


def page_fields(html: str | None, cast_class: str = CAST_CLASS, value_class: str = VALUE_CLASS,
                labels: tuple[str, ...] = BUDGET_LABELS) -> dict:
    """title, description, cast names and dollar budget of one page (nulls when absent)."""
    if html is None:
        return {"title": None, "description": None, "cast": None, "budget": None}
    reader = _PageReader(cast_class, value_class)
    reader.feed(html)
    reader.close()
    reader.end_cast()
    if reader._title_parts is not None and reader.title is None:
        reader.title = "".join(reader._title_parts)
    return {"title": reader.title, "description": reader.description, "cast": reader.cast,
            "budget": reader.budget(labels)}


# Ship this module's code inside the UDF itself, so executors need no copy of
# the package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_pages(html: Column, cast_class: str = CAST_CLASS, value_class: str = VALUE_CLASS,
                labels: tuple[str, ...] = BUDGET_LABELS) -> Column:
    """A struct column (title, description, cast, budget) parsed from ``html``."""

    @F.pandas_udf(PAGE_FIELDS)
    def _parse(pages: pd.Series) -> pd.DataFrame:
        fields = pd.DataFrame([page_fields(h, cast_class, value_class, labels) for h in pages],
                              columns=["title", "description", "cast", "budget"], dtype=object)
        return fields.astype({"budget": "Int64"})

    return _parse(html)
