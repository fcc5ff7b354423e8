"""Per-device time series: dwell times, logins, sessions, anchored sessions, timelines.

Logs are heavily skewed (one device can hold a large share of all lines), so
no operator here puts a device's raw events in one window partition:

1. Events are first reduced to distinct seconds with their multiplicity
   (``_t``, ``_n``). Times have one-second precision, so this partial
   aggregation (combined map-side) shrinks a hot device to at most one row
   per second of the log's span.
2. Order-dependent windows are partitioned by device *and* UTC day, so a
   window partition never holds more than 86,400 rows.
3. What crosses a day boundary (previous/next event, the running session
   start) comes from a per-(device, day) summary whose window is bounded by
   the number of active days.

All gap-based results only depend on distinct times: among equal times every
gap but the last is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400
LOGIN_GAP = 600
ANCHOR_GAP = 900


def per_second(events: DataFrame, key: str = "imei", time: str = "event_time") -> DataFrame:
    """``(key, _t, _n)``: distinct epoch seconds per key with their number of events."""
    return (events.groupBy(key, F.unix_seconds(time).alias("_t"))
            .agg(F.count(F.lit(1)).alias("_n")))


def with_neighbours(seconds: DataFrame, key: str = "imei", cross_days: bool = True) -> DataFrame:
    """Add ``_prev``/``_next``: the key's previous/next distinct second, NULL at the ends.

    With ``cross_days`` False, neighbours are looked for within the same UTC
    day only.
    """
    s = seconds.withColumn("_d", F.floor(F.col("_t") / DAY_SECONDS))
    w = Window.partitionBy(key, "_d").orderBy("_t")
    s = s.withColumn("_prev", F.lag("_t").over(w)).withColumn("_next", F.lead("_t").over(w))
    if not cross_days:
        return s
    # Day boundaries come from the window output (first and last second of each
    # day). Referencing ``_n`` keeps this branch's columns equal to the main
    # one, so Spark reuses the same shuffle instead of parsing the input again.
    edges = s.filter((F.col("_prev").isNull() | F.col("_next").isNull()) & (F.col("_n") > 0))
    days = edges.groupBy(key, "_d").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    wd = Window.partitionBy(key).orderBy("_d")
    days = days.select(key, "_d", F.lag("_last").over(wd).alias("_day_prev"),
                       F.lead("_first").over(wd).alias("_day_next"))
    return (_join_days(s, days, key)
            .withColumn("_prev", F.coalesce("_prev", "_day_prev"))
            .withColumn("_next", F.coalesce("_next", "_day_next"))
            .drop("_day_prev", "_day_next"))


def _join_days(s: DataFrame, days: DataFrame, key: str) -> DataFrame:
    """Left-join a per-(key, day) summary onto rows of the same keys and days.

    The key comparison is null-safe: no NULL-key filter is inferred for one
    side only, so both sides keep the same plan below the shuffle and Spark
    computes it once.
    """
    days = days.withColumnRenamed(key, "_day_key").withColumnRenamed("_d", "_day_d")
    cond = s[key].eqNullSafe(days["_day_key"]) & (s["_d"] == days["_day_d"])
    return s.join(days, cond, "left").drop("_day_key", "_day_d")


def _last_gap(gap: int) -> Column:
    g = F.col("_next") - F.col("_t")
    return F.when(F.col("_next").isNotNull() & (g < gap), g).otherwise(F.lit(0)).cast("long")


def neighbours(events: DataFrame, key: str = "imei") -> DataFrame:
    """Distinct seconds per key with their counts and previous/next seconds."""
    return with_neighbours(per_second(events, key), key)


def event_dwell(events: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """One row per event: seconds to the device's next later event when under ``gap``, else 0.

    Among events with equal time, all but one get 0 and one gets the gap to the
    next later event, so the multiset of rows does not depend on tie order.
    """
    return dwell_rows(neighbours(events, key), gap, key)


def dwell_rows(s: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """Per-event dwell rows from the output of :func:`neighbours`."""
    return (s.select(key, "_t", "_n", _last_gap(gap).alias("_dwell"),
                     F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_k"))
            .select(key, F.timestamp_seconds("_t").alias("event_time"),
                    F.when(F.col("_k") == F.col("_n"), F.col("_dwell"))
                    .otherwise(F.lit(0)).cast("long").alias("dwell_seconds")))


def session_summary(events: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """``(key, logins, online_seconds)``: 1 + gaps of at least ``gap``; sum of shorter gaps."""
    seconds = per_second(events, key).withColumn(
        "_d", F.floor(F.col("_t") / DAY_SECONDS).cast("long"))
    return combine_days(day_states(seconds, gap, key), gap, key)


def day_states(seconds: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """Per (key, UTC day): first and last second, gaps of at least ``gap`` and the sum of
    shorter gaps between the day's distinct seconds."""
    sec = seconds.groupBy(key, "_d", "_t").agg(F.sum("_n").alias("_n"))
    w = Window.partitionBy(key, "_d").orderBy("_t")
    g = F.col("_next") - F.col("_t")
    return (sec.withColumn("_next", F.lead("_t").over(w))
            .groupBy(key, "_d").agg(
                F.min("_t").alias("first_t"), F.max("_t").alias("last_t"),
                F.count_if(g >= gap).cast("long").alias("long_gaps"),
                F.sum(F.when(g < gap, g).otherwise(0)).cast("long").alias("online")))


def combine_days(states: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """Logins and online seconds per device from its day states (one row per active day).

    The gaps of a device are its in-day gaps plus, between consecutive active
    days, the gap from one day's last second to the next day's first.
    """
    w = Window.partitionBy(key).orderBy("_d")
    cross = F.col("first_t") - F.lag("last_t").over(w)
    with_cross = states.withColumn("_cross", cross)
    c = F.col("_cross")
    return with_cross.groupBy(key).agg(
        (F.lit(1) + F.sum("long_gaps") + F.count_if(c >= gap)).cast("long").alias("logins"),
        (F.sum("online") + F.coalesce(F.sum(F.when(c < gap, c)), F.lit(0)))
        .cast("long").alias("online_seconds"))


def active_spans(events: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """``(key, span, first_t, last_t)``: first and last second with an event in each span.

    Spans are fixed stretches of ``gap`` seconds, so no two events of one lie ``gap``
    apart: these two times are all that logins and online seconds depend on.
    """
    t = F.unix_seconds("event_time")
    return (events.groupBy(key, F.floor(t / gap).alias("span"))
            .agg(F.min(t).alias("first_t"), F.max(t).alias("last_t")))


def summary_of_spans(spans: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """Logins and online seconds per key from the output of :func:`active_spans`."""
    states = spans.select(key, F.col("span").alias("_d"), "first_t", "last_t",
                          F.lit(0).alias("long_gaps"),
                          (F.col("last_t") - F.col("first_t")).alias("online"))
    return combine_days(states, gap, key)


def summary_rows(s: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """Per-key logins and online seconds from the output of :func:`neighbours`."""
    g = F.col("_next") - F.col("_t")
    return s.groupBy(key).agg(
        (F.lit(1) + F.count_if(g >= gap)).cast("long").alias("logins"),
        F.sum(_last_gap(gap)).cast("long").alias("online_seconds"))


def daily_activity(events: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """Per key and UTC day: events, logins and online seconds, each day on its own."""
    s = with_neighbours(per_second(events, key), key, cross_days=False)
    g = F.col("_next") - F.col("_t")
    return s.groupBy(key, "_d").agg(
        F.sum("_n").cast("long").alias("events"),
        (F.lit(1) + F.count_if(g >= gap)).cast("long").alias("logins"),
        F.sum(_last_gap(gap)).cast("long").alias("online_seconds"))


def sessions(events: DataFrame, gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """One row per login session: ``(key, session_start, session_end, events, online_seconds)``.

    A session starts at a key's first event and at every event whose gap to
    the previous one is at least ``gap``. Sessions are first cut within each UTC
    day; then those of a key, at most one for every ``gap`` seconds, are put in
    order and joined where one goes on past midnight.
    """
    def begins(time: str, previous: str, order: Window) -> Column:
        """Start of the run that a row belongs to: the latest one after a long gap."""
        new = F.coalesce(F.col(time) - F.col(previous) >= gap, F.lit(True))
        return F.max(F.when(new, F.col(time))).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    in_day = Window.partitionBy(key, "_d").orderBy("_t")
    s = per_second(events, key).withColumn("_d", F.floor(F.col("_t") / DAY_SECONDS))
    s = s.withColumn("_prev", F.lag("_t").over(in_day))
    parts = (s.withColumn("_part", begins("_t", "_prev", in_day)).groupBy(key, "_d", "_part")
             .agg(F.max("_t").alias("_last"), F.sum("_n").alias("_n")))
    in_order = Window.partitionBy(key).orderBy("_part")
    parts = parts.withColumn("_prev", F.lag("_last").over(in_order))
    out = (parts.withColumn("_sid", begins("_part", "_prev", in_order)).groupBy(key, "_sid")
           .agg(F.max("_last").alias("_end"), F.sum("_n").alias("events")))
    return out.select(key, F.timestamp_seconds("_sid").alias("session_start"),
                      F.timestamp_seconds("_end").alias("session_end"),
                      F.col("events").cast("long"),
                      (F.col("_end") - F.col("_sid")).cast("long").alias("online_seconds"))


def stays(events: DataFrame, place: str, key: str = "imei") -> DataFrame:
    """``(key, place, valid_from, valid_to)``: a key's longest runs of events at one place.

    Events are ordered by time, those of one second by place. ``valid_to`` is the start
    of the key's next stay, NULL for the last one. Runs are cut within each UTC day;
    a summary of one row for each active day tells which runs go on past midnight and
    when the next one starts.
    """
    s = (events.select(key, place, F.unix_seconds("event_time").alias("_t")).distinct()
         .withColumn("_d", F.floor(F.col("_t") / DAY_SECONDS)))
    in_day = Window.partitionBy(key, "_d").orderBy("_t", place)
    runs = (s.withColumn("_before", F.lag(place).over(in_day))
            .filter(F.col("_before").isNull() | (F.col("_before") != F.col(place)))
            .withColumn("_next", F.lead("_t").over(in_day)))
    opening = F.col("_before").isNull()
    days = runs.groupBy(key, "_d").agg(
        F.max(F.when(opening, F.col(place))).alias("_first_place"),
        F.max(F.when(opening, F.col("_t"))).alias("_first"),
        F.min(F.when(~opening, F.col("_t"))).alias("_change"),
        F.max(F.when(F.col("_next").isNull(), F.struct("_t", place)))[place].alias("_last_place"))
    by_day = Window.partitionBy(key).orderBy("_d")
    from_end = Window.partitionBy(key).orderBy(F.desc("_d")).rowsBetween(
        Window.unboundedPreceding, -1)
    days = (days.withColumn("_goes_on", F.coalesce(
                F.lag("_last_place").over(by_day) == F.col("_first_place"), F.lit(False)))
            .withColumn("_start", F.when(F.col("_goes_on"), F.col("_change"))
                        .otherwise(F.col("_first")))
            .select(key, "_d", "_goes_on", F.min("_start").over(from_end).alias("_day_next")))
    return (_join_days(runs, days, key).filter(~(F.col("_before").isNull() & F.col("_goes_on")))
            .select(key, place, F.timestamp_seconds("_t").alias("valid_from"),
                    F.timestamp_seconds(F.coalesce("_next", "_day_next")).alias("valid_to")))


def actions_in_sessions(found: DataFrame, actions: DataFrame, kinds: list[str],
                        gap: int = LOGIN_GAP, key: str = "imei") -> DataFrame:
    """Sessions of :func:`sessions` with the number of actions of each kind in them.

    ``actions`` has the key, ``event_time`` and ``kind``. An action belongs to the session
    that began last before it, if that ended less than ``gap`` seconds before; sessions
    without actions stay. There is no range join: sessions, one piece for each UTC day
    that they reach into, and the actions, summed by second, are put in order together.
    """
    start, end = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    pieces = found.select(
        key, start.alias("_start"), end.alias("_end"),
        F.explode(F.sequence(F.floor(start / DAY_SECONDS), F.floor((end + gap - 1) / DAY_SECONDS)))
        .alias("_d"), *[F.lit(0).cast("long").alias(k) for k in kinds])
    pieces = pieces.withColumn("_t", F.greatest("_start", F.col("_d") * DAY_SECONDS))
    counts = actions.groupBy(key, F.unix_seconds("event_time").alias("_t")).agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    counts = counts.withColumn("_d", F.floor(F.col("_t") / DAY_SECONDS))
    rows = pieces.unionByName(counts, allowMissingColumns=True)
    # A session comes before the actions of its first second.
    so_far = (Window.partitionBy(key, "_d").orderBy("_t", F.asc_nulls_last("_start"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (rows.withColumn("_start", F.last("_start", ignorenulls=True).over(so_far))
            .withColumn("_end", F.last("_end", ignorenulls=True).over(so_far))
            .filter(F.col("_t") < F.col("_end") + gap))
    return rows.groupBy(key, "_start", "_end").agg(*[F.sum(k).alias(k) for k in kinds]).select(
        key, F.timestamp_seconds("_start").alias("session_start"),
        F.timestamp_seconds("_end").alias("session_end"), *kinds)


def anchored_sessions(events: DataFrame, gap: int = ANCHOR_GAP, key: str = "imei") -> DataFrame:
    """``(key, logins, total_seconds)`` measured from the start of the current login.

    Starting with the anchor at the first event, 1 login and 1 second, every
    later event adds its distance to the anchor; a distance of at least ``gap``
    also counts a login and moves the anchor to that event.

    The anchor chain is sequential, but a day only depends on the anchor it
    inherits through its *first* anchor, and an inherited anchor lies before
    midnight, so that first anchor is one of the day's events in its first
    ``gap`` seconds or the first event after them. Stage one therefore works
    per (key, day) - at most 86,400 distinct seconds - and emits, for each
    such candidate, the chain's logins, seconds and last anchor, plus the
    events before it. Stage two walks each key's days in order and picks one
    candidate per day: at most (days x (gap + 2)) small rows per key.
    """
    s = per_second(events, key).withColumn("_d", F.floor(F.col("_t") / DAY_SECONDS))
    days = (s.repartition(key, "_d").sortWithinPartitions(key, "_d", "_t")
            .mapInPandas(_day_candidates(gap, key),
                         f"{key} string, _d long, cand long, k long, s long, logins long, "
                         "total long, last long"))
    walked = (days.repartition(key).sortWithinPartitions(key, "_d", "cand")
              .mapInPandas(_walk_days(gap, key),
                           f"{key} string, logins long, total_seconds long"))
    return walked


def _group_reader():
    """A reader of key runs, built inside a function so tasks receive it by value."""

    def groups(batches, key_cols):
        """Yield ``(key tuple, {column: list})`` for runs of equal keys in key-sorted batches."""
        import pandas as pd

        pending = None
        for batch in batches:
            if pending is not None:
                batch = pd.concat([pending, batch], ignore_index=True)
            if batch.empty:
                continue
            cols = {c: batch[c].tolist() for c in batch.columns}
            keys = list(zip(*[cols[c] for c in key_cols]))
            start = 0
            last_start = max(i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1])
            for i in range(1, last_start + 1):
                if keys[i] != keys[i - 1]:
                    yield keys[start], {c: v[start:i] for c, v in cols.items()}
                    start = i
            pending = batch.iloc[last_start:].reset_index(drop=True)
        if pending is not None and not pending.empty:
            cols = {c: pending[c].tolist() for c in pending.columns}
            yield tuple(cols[c][0] for c in key_cols), cols

    return groups


def _day_candidates(gap: int, key: str):
    """Per (key, day) transfer rows; self-contained so tasks need only pandas."""
    groups = _group_reader()

    def run(batches):
        import bisect

        import pandas as pd

        cols = [key, "_d", "cand", "k", "s", "logins", "total", "last"]

        def frame(rows):
            return pd.DataFrame(rows, columns=cols).astype({"cand": "Int64", "last": "Int64"})

        rows = []
        for (k, d), g in groups(batches, [key, "_d"]):
            t, n = g["_t"], g["_n"]
            size, d0 = len(t), d * 86400
            pn, ptn = [0] * (size + 1), [0] * (size + 1)
            for i in range(size):
                pn[i + 1] = pn[i] + n[i]
                ptn[i + 1] = ptn[i] + (t[i] - d0) * n[i]
            # Chain from every position, backwards: next anchor, logins, seconds, last anchor.
            logins, total, last = [0] * size, [0] * size, [0] * size
            for p in range(size - 1, -1, -1):
                j = bisect.bisect_left(t, t[p] + gap, p + 1)
                seg = (ptn[j] - ptn[p]) - (t[p] - d0) * (pn[j] - pn[p])
                if j >= size:
                    logins[p], total[p], last[p] = 1, seg, t[p]
                else:
                    logins[p] = 1 + logins[j]
                    total[p] = seg + (t[j] - t[p]) + total[j]
                    last[p] = last[j]
            after = bisect.bisect_left(t, d0 + gap)
            rows += [(k, d, t[p], pn[p], ptn[p], logins[p], total[p], last[p])
                     for p in range(min(after + 1, size))]
            rows.append((k, d, None, pn[size], ptn[size], 0, 0, None))
            if len(rows) >= 10000:
                yield frame(rows)
                rows = []
        if rows:
            yield frame(rows)

    return run


def _walk_days(gap: int, key: str):
    """Per-key walk over the day transfer rows; self-contained for the tasks."""
    groups = _group_reader()

    def run(batches):
        import bisect

        import pandas as pd

        out = []
        for (k,), g in groups(batches, [key]):
            anchor, logins, total = None, 0, 0
            i, size = 0, len(g["_d"])
            while i < size:
                j = i
                while j < size and g["_d"][j] == g["_d"][i]:
                    j += 1
                d0 = int(g["_d"][i]) * 86400
                rows = [r for r in range(i, j) if not pd.isna(g["cand"][r])]
                none = next(r for r in range(i, j) if pd.isna(g["cand"][r]))
                rows.sort(key=lambda r: g["cand"][r])
                times = [int(g["cand"][r]) for r in rows]
                i = j
                if anchor is None:
                    r = rows[0]
                    logins, total, anchor = g["logins"][r], 1 + g["total"][r], int(g["last"][r])
                    continue
                pick = bisect.bisect_left(times, anchor + gap)
                if pick >= len(rows):
                    total += g["s"][none] + g["k"][none] * (d0 - anchor)
                    continue
                r = rows[pick]
                total += (g["s"][r] + g["k"][r] * (d0 - anchor) + (times[pick] - anchor)
                          + g["total"][r])
                logins += g["logins"][r]
                anchor = int(g["last"][r])
            out.append((k, int(logins), int(total)))
            if len(out) >= 10000:
                yield pd.DataFrame(out, columns=[key, "logins", "total_seconds"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=[key, "logins", "total_seconds"])

    return run


def timelines(events: DataFrame, key: str = "imei") -> DataFrame:
    """``(key, event_times, n_events)``: every event time in ascending order, duplicates kept."""
    s = per_second(events, key)
    arr = F.sort_array(F.collect_list(F.struct(F.col("_t"), F.col("_n"))))
    times = F.flatten(F.transform(arr, lambda x: F.array_repeat(
        F.timestamp_seconds(x["_t"]), x["_n"].cast("int"))))
    return s.groupBy(key).agg(times.alias("event_times"),
                              F.sum("_n").cast("long").alias("n_events"))
