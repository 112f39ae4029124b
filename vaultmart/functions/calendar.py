"""Batch calendar and calendar attributes.

The transform runs once a day at a fixed time of day.  A raw row becomes
visible to the first run at or after its arrival; rows that arrive before the
first run are seen by the first run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BatchCalendar:
    """Daily runs from ``first_day`` to ``last_day`` inclusive, each at ``run_at`` (HH:MM:SS)."""

    first_day: dt.date
    last_day: dt.date
    run_at: str = "23:00:00"

    @property
    def _run_seconds(self) -> int:
        h, m, s = (int(x) for x in self.run_at.split(":"))
        return h * 3600 + m * 60 + s

    def run_time(self, day: dt.date) -> dt.datetime:
        return dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=self._run_seconds)

    @property
    def last_run_time(self) -> dt.datetime:
        return self.run_time(self.last_day)

    def days(self) -> list[dt.date]:
        n = (self.last_day - self.first_day).days + 1
        return [self.first_day + dt.timedelta(days=i) for i in range(n)]

    def until(self, last_day: dt.date) -> "BatchCalendar":
        return BatchCalendar(self.first_day, last_day, self.run_at)

    def run_day(self, ts: Column) -> Column:
        """Date of the first run at or after ``ts``, never before ``first_day``."""
        d = F.to_date(ts)
        day = F.when(ts <= self.run_ts(d), d).otherwise(F.date_add(d, 1))
        return F.greatest(day, F.lit(self.first_day))

    def run_ts(self, day: Column) -> Column:
        """The run time of a run day, as timestamp_ntz."""
        return F.make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day),
            F.lit(self._run_seconds // 3600), F.lit(self._run_seconds % 3600 // 60),
            F.lit(self._run_seconds % 60).cast("decimal(8,6)"),
        )

    def runs(self, spark: SparkSession) -> DataFrame:
        """One row per run: run_day date and run_ts timestamp_ntz (size fixed by the calendar)."""
        n = (self.last_day - self.first_day).days + 1
        days = spark.range(n).select(F.date_add(F.lit(self.first_day), F.col("id").cast("int")).alias("run_day"))
        return days.select("run_day", self.run_ts(F.col("run_day")).alias("run_ts"))


def calendar_parts(day: Column, weekend_days: tuple[int, ...] = (0, 6)) -> list[Column]:
    """Calendar attributes of a date: year, month, day, day_of_week (0 = Sunday),
    three-letter day and month names, quarter, ISO week and a weekend flag."""
    dow = (F.dayofweek(day) - 1).cast("int")
    return [
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        F.dayofmonth(day).cast("int").alias("day"),
        dow.alias("day_of_week"),
        F.dayname(day).alias("day_name"),
        F.monthname(day).alias("month_name"),
        F.quarter(day).cast("int").alias("quarter"),
        F.weekofyear(day).cast("int").alias("week_of_year"),
        dow.isin(list(weekend_days)).alias("is_weekend"),
    ]
