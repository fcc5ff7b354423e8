"""Keyed field extraction from log lines whose JSON is never parsed.

API and search lines carry each field either in the outer JSON object
(``"key":"value"``) or inside an escaped payload (``\\"key\\":\\"value\\"``).
A field is taken from the first plain occurrence, else from the first escaped
one, else it is the sentinel ``no<key>``. Only quoted values count, keys are
case-sensitive and values are neither unescaped nor trimmed. The lookups are
substring tests plus one regular expression, so they stay inside whole-stage
code generation and tolerate broken JSON.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_field(line: Column, key: str) -> Column:
    """Value of ``key`` in ``line``: plain form first, then escaped form, else ``no<key>``."""
    k = re.escape(key)
    plain_mark = f'"{key}":"'
    escaped_mark = f'\\"{key}\\":\\"'
    plain = F.regexp_extract(line, f'"{k}":"([^"]*)', 1)
    escaped = F.regexp_extract(line, f'(?s)\\\\"{k}\\\\":\\\\"(.*?)(?:\\\\"|$)', 1)
    return (F.when(line.contains(plain_mark), plain)
            .when(line.contains(escaped_mark), escaped)
            .otherwise(F.lit("no" + key)))


def first_group(line: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``, or ``''`` when nothing matches."""
    return F.regexp_extract(line, pattern, 1)


def all_digits(c: Column) -> Column:
    """True when ``c`` is one or more ASCII digits."""
    return c.rlike(r"^[0-9]+\z")


def select_once(df, *cols: Column):
    """Project ``cols`` (aliased columns) so that each is evaluated exactly once per row.

    Catalyst pushes filters below projections by inlining the projected
    expressions, so a filter on a parsed field would run the regular
    expressions again. Projecting through ``inline(array(struct(...)))``
    puts a generator between the two that filters cannot be pushed past.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))
