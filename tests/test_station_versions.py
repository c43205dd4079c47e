"""Station versions from made-up documents: renamed, closed, reopened and repeated stations."""

from __future__ import annotations

import datetime as dt
import json

from pedalflow.operators.station_versions import station_versions

DAY = 86400


def at(seconds):
    return None if seconds is None else dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def test_versions_follow_each_change(spark):
    a, b = {"station_id": "a", "name": "Pier", "capacity": 9, "lat": 1.5, "lon": 2.0}, {"station_id": "b", "name": None}
    bodies = [(1, 10, [a, b]), (2, 20, [a, a | {"name": "Old"}, {"name": "no id"}]), (3, DAY, [a | {"name": "pier"}, b]), (4, 3 * DAY, []),
              (5, 3 * DAY + 5, [b]), (6, 3 * DAY + 5, [a]), (6, 3 * DAY + 5, [a])]  # the greatest id of one time counts
    rows = [(i, json.dumps({"last_updated": t, "data": {"stations": s}})) for i, t, s in bodies]
    rows += [(7, json.dumps({"last_updated": 15})), (8, '{"last_updated": 16, "data": {"stations": ['), (9, None)]
    found = station_versions(spark.createDataFrame(rows, "doc_id long, body string")).collect()
    got = {(r.station_id, r.name, r.capacity, r.valid_from.astimezone(dt.timezone.utc), r.valid_to and r.valid_to.astimezone(dt.timezone.utc)) for r in found}
    assert len(found) == len(got) and got == {
        ("a", "Pier", 9, at(10), at(DAY)), ("a", "pier", 9, at(DAY), at(3 * DAY)), ("a", "Pier", 9, at(3 * DAY + 5), None),
        ("b", None, None, at(10), at(20)), ("b", None, None, at(DAY), at(3 * DAY))}
