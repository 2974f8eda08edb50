"""Alerts for statement files that are overdue, and all-clears once they land.

The three statement tables are read as one stream of arrivals.  Its watermark, the
greatest arrival time so far, serves as the clock: each daily feed sets a timer for
the deadline of its next file, so an alert is raised when the deadline has passed, whether
or not the file ever comes.

Each micro-batch is reduced to one row for each file and task before anything is shuffled,
and only files with an expected name go on, so the state is an arrival time for each feed and day.
Alerts are written by a file sink that records what each micro-batch added: a restart
with the same work folder neither loses nor repeats one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ledgerlake.functions.dates import first_date_run
from ledgerlake.plans.quality import DEADLINE_HOUR, EXPECTED_FILES
from ledgerlake.streaming.common import new_work_dir, run_stateful_stream, table_stream

ALERT_SCHEMA = "feed string, business_date date, event string, expected_file string, event_time timestamp_ntz"
EPOCH = dt.date(1970, 1, 1)
HOUR = 3_600_000_000  # times are in microseconds


def clock_micros(time: str) -> Column:
    """Microseconds from 1970 to a local time as the clock showed it, whatever the session's time zone."""
    return F.expr(f"(unix_date(to_date({time})) * 24L + hour({time})) * {HOUR}L + minute({time}) * 60000000L + cast(extract(SECOND FROM {time}) * 1000000 AS long)")


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last arrival of each file among some lines."""
    for batch in filter(len, batches):
        files = pa.Table.from_batches([batch]).group_by(["feed", "file_name"]).aggregate([("received_at", "min"), ("received_at", "max")])
        yield from files.select(["feed", "file_name", "received_at_min", "received_at_max"]).rename_columns(["feed", "file_name", "landed", "seen"]).to_batches()


class Deadlines(StatefulProcessor):
    """Judges one feed's files day by day, as the clock passes their deadlines.  Days count from 1970."""

    def __init__(self, start: dt.date, hour: int) -> None:
        self.start, self.hour = (start - EPOCH).days, hour

    def init(self, handle) -> None:
        self.handle = handle
        self.days = handle.getValueState("days", "due int, latest int")  # the next day to judge; the latest in any file name
        self.landed = handle.getMapState("landed", "day int", "at long")

    def handleInputRows(self, key, rows, timerValues):
        due, latest = self.days.get() if self.days.exists() else (self._weekday(self.start), -1)
        events = []
        arrivals = pd.concat(list(rows))
        latest = max(latest, int(arrivals["day"].max()))
        own = arrivals[arrivals["of_feed"] == key[0]].groupby("day")["at"].min()
        for day, at in own.items():
            if not self.landed.containsKey((int(day),)):
                self.landed.updateValue((int(day),), (int(at),))
                if self._weekday(self.start) <= day < due and self._weekday(day) == day:
                    events.append((key[0], int(day), "landed", int(at)))
        yield self._judged(key[0], due, latest, timerValues.getCurrentWatermarkInMs() * 1000, events)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield self._judged(key[0], *self.days.get(), timerValues.getCurrentWatermarkInMs() * 1000, [])

    def close(self) -> None:
        pass

    @staticmethod
    def _weekday(day: int) -> int:
        """The day itself, or the Monday after a weekend."""
        return day + max(0, 7 - (day + 3) % 7) if (day + 3) % 7 > 4 else day

    def _deadline(self, day: int) -> int:
        return ((day + 1) * 24 + self.hour) * HOUR

    def _judged(self, feed: str, due: int, latest: int, now: int, events: list) -> pd.DataFrame:
        while due <= latest and self._deadline(due) < now:
            at = self.landed.getValue((due,))[0] if self.landed.containsKey((due,)) else None
            if at is None or at > self._deadline(due):
                events.append((feed, due, "overdue", self._deadline(due)))
                if at is not None:
                    events.append((feed, due, "landed", at))
            due = self._weekday(due + 1)
        self.days.update((due, latest))
        if due <= latest:
            self.handle.registerTimer(self._deadline(due) // 1000)
        return pd.DataFrame(events, columns=["feed", "day", "event", "at"]).astype({"day": "int32", "at": "int64"})


def overdue_files(streams: list[DataFrame], start: dt.date = dt.date(2024, 1, 2), deadline_hour: int = DEADLINE_HOUR, lateness: str = "0 seconds") -> DataFrame:
    """``overdue`` and ``landed`` events of every daily feed, from streams of statement lines.

    A file of business date D is due by ``deadline_hour`` o'clock on the next calendar day.
    Judged are the weekdays from ``start`` to the latest date in any expected name.  The lines must
    arrive in the order of ``received_at``, but for ``lateness``, by which alerts are held back.
    """
    schema = "feed string, file_name string, landed timestamp_ntz, seen timestamp_ntz"
    lines = [s.select("feed", "file_name", "received_at").mapInArrow(_files, schema) for s in streams]
    files = lines[0]
    for more in lines[1:]:
        files = files.union(more)
    files = files.select("feed", "file_name", clock_micros("landed").alias("at"), F.timestamp_micros(clock_micros("seen")).alias("seen")).withWatermark("seen", lateness)
    affixes = F.create_map(*[x for f, _, p, s in EXPECTED_FILES for x in (F.lit(f), F.array(F.lit(p), F.lit(s)))])
    day, affix = first_date_run("file_name"), affixes[F.col("feed")]
    expected = F.col("file_name") == F.concat(affix[0], F.date_format(day, "yyyyMMdd"), affix[1])
    feeds = F.array(*[F.lit(f) for f, *_ in EXPECTED_FILES])
    # Every feed hears of each file, as its date tells what is due.  The time in the condition keeps Spark from
    # filtering before the watermark, which all files move.
    heard = files.select(F.explode(F.when(expected & (F.col("seen") > F.lit(dt.datetime(1970, 1, 1))), feeds)).alias("feed"), F.col("feed").alias("of_feed"), F.unix_date(day).alias("day"), "at", "seen")
    events = heard.groupBy("feed").transformWithStateInPandas(Deadlines(start, deadline_hour), "feed string, day int, event string, at long", "Append", "EventTime")
    dated = events.withColumn("business_date", F.date_from_unix_date("day"))
    return dated.select(
        "feed", "business_date", "event", F.concat(affix[0], F.date_format("business_date", "yyyyMMdd"), affix[1]).alias("expected_file"),
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(at AS decimal(18, 0)) / 1000000)").alias("event_time"))


def delivery_alerts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """All alerts of the statement files landed so far.

    A later call with the same ``work`` folder goes on where this one stopped.
    """
    work = work or new_work_dir(spark, "delivery_alerts")
    events = overdue_files([table_stream(spark, base, table) for table in sorted({t for _, t, _, _ in EXPECTED_FILES})])
    writer = events.writeStream.format("parquet").option("path", f"{work}/alerts").option("checkpointLocation", f"{work}/checkpoint")
    run_stateful_stream(spark, writer)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/alerts")


_ARRIVALS = " UNION ALL ".join(f"SELECT feed, file_name, received_at FROM {t}" for t in sorted({t for _, t, _, _ in EXPECTED_FILES}))
_EXPECTED = ", ".join(f"('{f}', '{p}', '{s}')" for f, _, p, s in EXPECTED_FILES)
DELIVERY_ALERTS_SQL = f"""
WITH arrivals AS ({_ARRIVALS}), expected(feed, prefix, suffix) AS (VALUES {_EXPECTED}),
files AS (SELECT feed, file_name, min(received_at) AS landed FROM arrivals GROUP BY ALL),
latest AS (SELECT max(try_strptime(substr(file_name, length(prefix) + 1, 8), '%Y%m%d')) AS d FROM files JOIN expected USING (feed)
           WHERE regexp_full_match(file_name, prefix || '[0-9]{{8}}' || replace(suffix, '.', '[.]'))),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-01-02', d, INTERVAL 1 DAY)) AS DATE) AS business_date FROM latest),
due AS (SELECT feed, business_date, prefix || strftime(business_date, '%Y%m%d') || suffix AS expected_file,
               CAST(business_date + 1 AS TIMESTAMP) + INTERVAL {DEADLINE_HOUR} HOUR AS deadline
        FROM days, expected WHERE isodow(business_date) <= 5),
judged AS (SELECT due.*, landed FROM due LEFT JOIN files ON due.feed = files.feed AND expected_file = file_name
           WHERE deadline < (SELECT max(received_at) FROM arrivals) AND (landed IS NULL OR landed > deadline))
SELECT feed, business_date, 'overdue' AS event, expected_file, deadline AS event_time FROM judged
UNION ALL SELECT feed, business_date, 'landed', expected_file, landed FROM judged WHERE landed IS NOT NULL
"""
