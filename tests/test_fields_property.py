"""Keyed field extraction against a direct statement of the rule on generated lines.

The lines are made up for the test: JSON-like fragments with the key in plain form, in
escaped form, with an unquoted value, or absent, in random order and with random values.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logweave.functions.fields import keyed_field

KEYS = ["id", "imei", "subjectNum", "requesttype"]
VALUES = ["", "7", "A-1", "13900000000", "x y", "return", "中文", "a\\b"]


def expected(line: str, key: str) -> str:
    plain, escaped = f'"{key}":"', f'\\"{key}\\":\\"'
    if plain in line:
        rest = line[line.index(plain) + len(plain):]
        return rest.split('"', 1)[0]
    if escaped in line:
        rest = line[line.index(escaped) + len(escaped):]
        return rest.split('\\"', 1)[0]
    return "no" + key


def fragment(rng: random.Random, key: str) -> str:
    value = rng.choice(VALUES).replace('"', "")
    form = rng.choice(["plain", "escaped", "unquoted", "absent", "other"])
    if form == "plain":
        return f'"{key}":"{value}"'
    if form == "escaped":
        return f'\\"{key}\\":\\"{value}\\"'
    if form == "unquoted":
        return f'"{key}":0'
    if form == "other":
        return f'"{key.upper()}x":"{value}"'
    return ""


def test_keyed_field_matches_rule(spark):
    rng = random.Random(3)
    lines = []
    for _ in range(400):
        parts = [fragment(rng, rng.choice(KEYS)) for _ in range(rng.randint(0, 6))]
        lines.append("{" + ",".join(p for p in parts if p) + "}")
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, line string")
    got = df.select("i", *[keyed_field(F.col("line"), k).alias(k) for k in KEYS]).collect()
    for row in got:
        line = lines[row.i]
        for k in KEYS:
            assert row[k] == expected(line, k), (line, k)
