"""Log lines read in plain Python, as an independent statement of what the jobs should find."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def lines(base: str, name: str) -> list[str]:
    return [r["line"] for r in rows(base, name)]


def compact_time(text: str | None) -> int | None:
    """Epoch seconds of the first 14 characters, read as UTC."""
    if not text or not re.fullmatch("[0-9]{14}", text[:14], re.ASCII):
        return None
    try:
        return int(dt.datetime.strptime(text[:14], "%Y%m%d%H%M%S").replace(tzinfo=UTC).timestamp())
    except ValueError:
        return None


def written_time(text: str) -> int | None:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    return compact_time(re.sub("[-: ]", "", text))


def group(pattern: str, text: str) -> str:
    found = re.search(pattern, text, re.ASCII)
    return found[1] if found else ""


def field(line: str, key: str) -> str:
    for mark, end in ((f'"{key}":"', '"'), (f'\\"{key}\\":\\"', '\\"')):
        if mark in line:
            return line.split(mark, 1)[1].split(end, 1)[0]
    return "no" + key


def device_event(line: str) -> tuple[str, int | None]:
    return (group(r'\\"imei\\":\\"([A-Za-z0-9]+)\\"', line),
            compact_time(group(r'"logid":"([0-9]+)",', line)))


def click(line: str) -> dict:
    """The fields of a click line, whether or not the click jobs keep it."""
    text = line.translate({ord(c): None for c in '"\\{\t'})
    return {"imei": group("imei:([a-zA-Z0-9]+),", text), "name": group("NAME:(.+),NOTE", text),
            "time": compact_time(group(r"logid:(\d+),", text)),
            "kept": all(k in line for k in ("imei", "logid", "requestip"))}


def api_device(line: str) -> str:
    found = [field(line, k) for k in ("imei", "ashwid", "client_mark_id")]
    return next((v for v, k in zip(found, ("imei", "ashwid", "client_mark_id")) if v != "no" + k),
                "noimei")


def api_time(line: str) -> int | None:
    logid, asked = field(line, "logid"), field(line, "requesttime")
    if len(logid) > 9:
        return compact_time(logid)
    if logid == "nologid" and asked != "norequesttime":
        return compact_time(re.sub("[-: ]", "", asked))
    return compact_time(re.sub("[-: ]", "", line)) if line.startswith("20") else None


def day(seconds: int | None) -> str:
    return "none" if seconds is None else f"{dt.datetime.fromtimestamp(seconds, UTC):%Y%m%d}"
