"""Day completeness against the daily load repeated for every landing date."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from catraca import jobs, schema
from catraca.plans import facts as fact_plans
from catraca.sources.landing import LandingArea

FIRST = dt.datetime(2025, 5, 2, 6)
DAY = dt.timedelta(days=1)


def repeated_loads(area: LandingArea) -> dict:
    """{(landing date, day): (total, share)} by loading the rows landed until each date anew."""
    taps, totals = area.taps, {}
    for (day,) in taps.select(F.to_date("loaded_at")).distinct().collect():
        area.taps = taps.filter(F.to_date("loaded_at") <= F.lit(day))
        for date, total in fact_plans.load_daily_facts(area).groupBy("data_referencia").agg(F.sum("total_validacoes")).collect():
            totals[day, date] = total
    area.taps, latest = taps, max(day for day, _ in totals)
    return {(day, date): (total, total / totals[latest, date] if totals.get((latest, date)) else None) for (day, date), total in totals.items()}


def by_key(rows) -> dict:
    found = rows.collect()
    got = {(r.landed_until, r.data_referencia): (r.total_validacoes, r.share) for r in found}
    assert len(got) == len(found)
    return got


def test_given_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert by_key(jobs.day_completeness(spark, folder)) == repeated_loads(LandingArea(spark, folder))
