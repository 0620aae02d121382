"""Demand reports over the fact tables: totals by mode, month, hour and day, rankings and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catraca.schema import DATE, HOUR, MODAL, TOTAL


def _total() -> F.Column:
    return F.sum(TOTAL).alias(TOTAL)


def volume_by_modal(facts: DataFrame) -> DataFrame:
    """Total taps per mode label."""
    return facts.groupBy(MODAL).agg(_total())


def monthly_series(facts: DataFrame) -> DataFrame:
    """Total taps per (month, mode label); months without rows are absent."""
    return facts.groupBy(DATE, MODAL).agg(_total())


def volume_by_hour(facts: DataFrame) -> DataFrame:
    """Total taps per hour of day over all dates and modes."""
    return facts.groupBy(HOUR).agg(_total())


def volume_by_hour_modal(facts: DataFrame) -> DataFrame:
    """Total taps per (hour of day, mode label) over all dates."""
    return facts.groupBy(HOUR, MODAL).agg(_total())


def ranked(df: DataFrame, order: list[F.Column], name: str, k: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... by ``order``; with ``k``, keep only the first k (a distributed top-k).

    The input is a report-sized aggregate; with ``k`` the ranking window only ever sees k rows.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def peak_hours(facts: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest (hour, mode) pairs, by total descending, then hour and mode ascending."""
    order = [F.col(TOTAL).desc(), F.col(HOUR).asc(), F.col(MODAL).asc()]
    return ranked(volume_by_hour_modal(facts), order, "rank", k).select("rank", HOUR, MODAL, TOTAL)


def top_modals(facts: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` modes with the most taps; ties go to the smaller label."""
    order = [F.col(TOTAL).desc(), F.col(MODAL).asc()]
    return ranked(volume_by_modal(facts), order, "rank", k).select("rank", MODAL, TOTAL)


def top_modal_hourly_profile(facts: DataFrame, k: int = 4) -> DataFrame:
    """Hour-of-day totals of each of the ``k`` busiest modes (a semi join against k labels)."""
    top = F.broadcast(top_modals(facts, k).select(MODAL))
    return facts.join(top, MODAL, "left_semi").groupBy(MODAL, HOUR).agg(_total())


def ordered_frequencies(modal_totals: DataFrame, hour_totals: DataFrame) -> DataFrame:
    """Mode totals ranked by volume and hour totals ordered by hour, each with its position."""
    modal = ranked(modal_totals, [F.col(TOTAL).desc(), F.col(MODAL).asc()], "position").select(
        F.lit("modal").alias("report"), "position", F.col(MODAL).alias("label"), F.lit(None).cast("int").alias(HOUR), TOTAL
    )
    hour = ranked(hour_totals, [F.col(HOUR).asc()], "position").select(
        F.lit("hour").alias("report"), "position", F.lit(None).cast("string").alias("label"), F.col(HOUR), TOTAL
    )
    return modal.unionByName(hour)


def daily_series_by_modal(facts: DataFrame) -> DataFrame:
    """Daily totals per mode label, with the number of hourly rows summed."""
    return facts.groupBy(DATE, MODAL).agg(_total(), F.count("*").alias("hours"))


def modal_share_by_hour(facts: DataFrame) -> DataFrame:
    """Each mode's share of the taps of each hour of day.

    The hour totals (at most one row per hour) are joined back by broadcast.
    """
    by_pair = volume_by_hour_modal(facts)
    by_hour = F.broadcast(volume_by_hour(facts).withColumnRenamed(TOTAL, "hour_total"))
    return by_pair.join(by_hour, HOUR).select(
        HOUR,
        MODAL,
        TOTAL,
        "hour_total",
        F.when(F.col("hour_total") != 0, F.col(TOTAL) / F.col("hour_total")).alias("share"),
    )


def weekday_hour_profile(facts: DataFrame) -> DataFrame:
    """Average taps per (weekday, hour, mode) over the dates that have a row for the key.

    ``weekday`` is 1 for Monday to 7 for Sunday.
    """
    weekday = (F.weekday(DATE) + 1).cast("int").alias("weekday")
    return (
        facts.groupBy(weekday, HOUR, MODAL)
        .agg(F.countDistinct(DATE).alias("days"), _total())
        .withColumn("mean_per_day", F.col(TOTAL) / F.col("days"))
    )


def peak_hour_by_day(facts: DataFrame) -> DataFrame:
    """For each date: the hour with most taps over all modes (earliest on ties), its total and share."""
    per_hour = facts.groupBy(DATE, HOUR).agg(_total())
    best = F.max(F.struct(F.col(TOTAL).alias("t"), (-F.col(HOUR)).alias("h")))
    per_day = per_hour.groupBy(DATE).agg(best.alias("best"), F.sum(TOTAL).alias("day_total"))
    return per_day.select(
        DATE,
        (-F.col("best.h")).cast("int").alias("peak_hour"),
        F.col("best.t").alias("peak_total"),
        "day_total",
        F.when(F.col("day_total") != 0, F.col("best.t") / F.col("day_total")).alias("peak_share"),
    )
