"""Station rhythms and their groups against plain Python and the best of all possible groupings."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from pedalflow.operators import rhythms

MESSAGES = "station_id string, broker_time timestamp, num_bikes_available int, num_docks_available int"


def test_rhythms_match_plain_means(spark):
    rng, start = random.Random(3), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(rng.choice(["a", "b", None]), start + dt.timedelta(minutes=37 * i), rng.choice([0, 3, 7, -1, None]), rng.choice([0, 5, None])) for i in range(90)]
    want = {}
    for station in ("a", "b"):
        own = [(r[1].hour, r[2] / (r[2] + r[3])) for r in rows if r[0] == station and None not in r and min(r[2:]) >= 0 and r[2] + r[3]]
        mean = lambda hours: np.mean([f for h, f in own if h in hours] or [f for _, f in own])
        want[station] = pytest.approx([mean([h]) for h in range(24)])
    assert {r.station_id: r.rhythm for r in rhythms.station_rhythms(spark.createDataFrame(rows, MESSAGES)).collect()} == want


def cost(points: np.ndarray, groups: tuple) -> float:
    return sum(((own - own.mean(axis=0)) ** 2).sum() for own in (points[np.equal(groups, g)] for g in set(groups)))


def test_groups_are_close_to_the_best_ones(spark):
    points = np.random.default_rng(4).random((9, 24)).round(3)
    points[8] = points[0]
    df = spark.createDataFrame([(str(i), p.tolist()) for i, p in enumerate(points)], "station_id string, rhythm array<double>")
    least = min(cost(points, g) for g in itertools.product(range(3), repeat=9))
    found = {r.station_id: r.station_group for r in rhythms.rhythm_groups(df, 3).collect()}
    groups = tuple(found[str(i)] for i in range(9))
    assert set(groups) == {0, 1, 2} and cost(points, groups) <= 1.1 * least
    assert {r.station_id: r.station_group for r in rhythms.rhythm_groups(df.repartition(5), 3).collect()} == found


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_rhythms_have_a_group_each(spark, n):
    df = spark.createDataFrame([(str(i), [float(i % n)] * 24) for i in range(2 * n)], "station_id string, rhythm array<double>")
    found = {r.station_id: r.station_group for r in rhythms.rhythm_groups(df).collect()}
    assert len(found) == 2 * n and all(found[str(i)] == i % n for i in range(2 * n))
