"""Rider segments against many k-means runs on one machine, and their laws."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np

from catraca import jobs, schema
from catraca.operators import segments
from catraca.sources.landing import LandingArea


def spread(points: np.ndarray, groups: np.ndarray) -> float:
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))


def least_spread(points: np.ndarray, k: int, starts: int = 60) -> float:
    """The best of many runs of k-means from random cards."""
    random, best = np.random.default_rng(7), np.inf
    for _ in range(starts):
        means = points[random.choice(len(points), k, replace=False)]
        for _ in range(40):
            groups = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
            means = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else means[g] for g in range(k)])
        best = min(best, spread(points, groups))
    return best


def test_segments_are_as_close_as_any_others(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cards = segments.hour_profiles(LandingArea(spark, folder).daily_records())
    rows = sorted(segments.rider_segments(cards).collect())
    points, groups = np.array([r.profile for r in rows]), np.array([r.segment for r in rows])
    assert np.allclose(points.sum(axis=1), 1) and len(rows) == cards.count()
    some = np.random.default_rng(1).permutation(len(points))[:3000]
    assert spread(points, groups) <= 1.1 * least_spread(points[some], 4) * len(points) / len(some)
    sizes = Counter(groups.tolist())
    assert set(sizes) <= {1, 2, 3, 4} and [sizes[g] for g in sorted(sizes)] == sorted(sizes.values(), reverse=True)
    assert len({(tuple(r.profile), r.segment) for r in rows}) == len({tuple(r.profile) for r in rows})
    again = jobs.rider_segments(spark, folder)
    assert {tuple(r) for r in again.collect()} == {(r.cartao, r.taps, r.segment) for r in rows}


def test_commuters_and_evening_riders(spark):
    # Made-up taps; every row landed twice, and a bad quantity drops nothing.
    at = dt.datetime(2025, 5, 1)
    ride = lambda card, hour, n: ("f.csv", n, None, None, f"{1 + n % 9:02}/05/2025 {hour:02}:05:00", "VLT", "L1", "abc", card, at)
    rows = [ride(f"day{c}", (7, 18)[n % 2], n) for c in range(5) for n in range(8)] + [ride(f"night{c}", 22, n) for c in range(3) for n in range(4)]
    taps = spark.createDataFrame(rows * 2 + [ride(" ", 3, 99)], schema.TAP_RECORDS)
    found = segments.rider_segments(segments.hour_profiles(taps))
    assert {(r.cartao[:3], r.taps, r.segment) for r in found.collect()} == {("day", 8, 1), ("nig", 4, 2)}
    means = {r.segment: (r.cards, r.profile[7], r.profile[18], r.profile[22]) for r in segments.segment_profiles(found).collect()}
    assert means == {1: (5, 0.5, 0.5, 0.0), 2: (3, 0.0, 0.0, 1.0)}
    assert segments.rider_segments(segments.hour_profiles(taps.limit(0))).count() == 0
