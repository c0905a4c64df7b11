"""Operational jobs on small made-up logs, next to plain-Python readings of the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tests.conftest import as_bag, rows_of
from trafficlens import schema as S
from trafficlens.operators import monitoring, visits
from trafficlens.plans import reports
from trafficlens.sources import daily_store

DAY = dt.datetime(2026, 1, 5)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def typed(spark, rows):
    """A typed log from (request_id, timestamp, user_id, path, status_code, response_time_ms)."""
    return spark.createDataFrame(rows, S.TYPED_WEB_LOG)


def test_error_bursts_reach_past_the_last_request(spark):
    log = typed(spark, [(1, at(0.5), "u", "/", 500, 1), (2, at(0), "u", "/", None, 1), (3, None, "u", "/", 500, 1)])
    found = sorted(rows_of(monitoring.error_bursts(log, 3, 0.25)))
    assert found == [(at(m), 2, 1, 0.5) for m in range(3)]
    assert rows_of(monitoring.error_bursts(log, 3, 0.5)) == []
    assert rows_of(monitoring.error_bursts(log.limit(0))) == []


def test_percentiles_stay_within_their_error_also_when_merged(spark):
    rng = random.Random(7)
    paths = {"/hot": [int(rng.lognormvariate(4, 1)) for _ in range(60_000)], "/one": [9], None: [3, 1, 2, 2]}
    rows = [(path, ms) for path, values in paths.items() for ms in values] + [("/none", None)]
    rng.shuffle(rows)
    parts = [
        monitoring.latency_sketches(spark.createDataFrame(rows[n::3], "path string, response_time_ms int"))
        for n in range(3)
    ]
    merged = monitoring.merge_latency_sketches(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    whole = monitoring.latency_sketches(spark.createDataFrame(rows, "path string, response_time_ms int"))
    for sketches in (whole, merged):
        found = {r[0]: r[1:] for r in rows_of(monitoring.latency_percentiles(sketches))}
        assert found.pop("/none") == (1, None, None, None)
        assert set(found) == set(paths)
        for path, (requests, *percentiles) in found.items():
            values = paths[path]
            assert requests == len(values)
            for value, q in zip(percentiles, (0.5, 0.95, 0.99)):
                assert value in values
                assert sum(v < value for v in values) / len(values) <= q + 0.002
                assert sum(v <= value for v in values) / len(values) >= q - 0.002


def brute_concurrency(flights):
    flights = [(s, e) for s, e in flights if e is not None and e > s]
    hour, found = min(s for s, _ in flights).replace(minute=0, second=0, microsecond=0), []
    while hour < max(e for _, e in flights):
        following = hour + dt.timedelta(hours=1)
        moments = sorted({hour} | {s for s, _ in flights if hour <= s < following})
        levels = [(sum(s <= m < e for s, e in flights), m) for m in moments]
        level, moment = max(levels, key=lambda x: (x[0], -x[1].timestamp()))
        if level:
            found.append((hour, level, moment))
        hour = following
    return found


@pytest.mark.parametrize("seed", range(4))
def test_peak_concurrency_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    flights = [(at(0), at(300)), (at(60), at(120)), (at(120), at(121)), (at(5), at(5)), (at(6), None)]
    for _ in range(40):
        start = rng.randrange(0, 900, 5)
        flights.append((at(start), at(start + rng.choice([-5, 5, 20, 60, 200]))))
    table = spark.createDataFrame(flights, "started_at timestamp_ntz, ended_at timestamp_ntz")
    assert sorted(rows_of(monitoring.peak_concurrency(table))) == brute_concurrency(flights)


def test_peak_concurrency_of_no_requests(spark):
    assert rows_of(monitoring.peak_concurrency(spark.createDataFrame([], "started_at timestamp_ntz, ended_at timestamp_ntz"))) == []


def test_visits_split_only_after_more_than_the_gap(spark):
    log = typed(
        spark,
        [
            (4, at(61), "a", "/late", 200, 1),
            (1, at(1), "a", "/in", 404, 1),
            (3, at(31), "a", None, None, 1),
            (3, at(31), "a", None, None, 1),
            (5, at(91.1), "a", "/new", 200, 1),
            (6, None, "a", "/lost", 200, 1),
            (7, at(2), None, "/lost", 200, 1),
            (8, at(2), "A", "/other", 200, 1),
        ],
    )
    assert as_bag(visits.visitor_sessions(log).collect()) == as_bag(
        [
            ("a", at(1), at(61), 4, 1, "/in", "/late"),
            ("a", at(91.1), at(91.1), 1, 0, "/new", "/new"),
            ("A", at(2), at(2), 1, 0, "/other", "/other"),
        ]
    )


# Made-up raw lines: one repeated, one without a time, two with unreadable fields.
RAW = [
    (1, "2026-01-05T10:00:00", "u1", "/a", "200", "12"),
    (1, "2026-01-05T10:00:00", "u1", "/a", "200", "12"),
    (2, "2026-01-06T10:00:00", "u1", "/b", "404", None),
    (3, None, "u2", "/c", "200", "7"),
    (4, "junk", "u2", "/c", "200", "1.5"),
    (5, "2026-01-06T11:00:00", "u2", "/c", "ok", "7"),
]


def test_daily_log_holds_each_request_once_in_any_batching(spark, scratch):
    raw = "request_id long, timestamp string, user_id string, path string, status_code string, response_time_ms string"
    for name, batches in {"whole": [RAW], "again": [RAW[1:4], RAW[3:], RAW[:2], RAW]}.items():
        store, quarantine = f"{scratch}/{name}", f"{scratch}/{name}-bad"
        for batch in batches:
            daily_store.load_daily_log(spark.createDataFrame(batch, raw), store, quarantine)
        assert sorted(rows_of(daily_store.read_daily_log(spark, store))) == [
            (1, dt.datetime(2026, 1, 5, 10), "u1", "/a", 200, 12),
            (2, dt.datetime(2026, 1, 6, 10), "u1", "/b", 404, None),
            (3, None, "u2", "/c", 200, 7),
        ]
        assert sorted(rows_of(daily_store.read_quarantine(spark, quarantine))) == [
            (*RAW[4], ["timestamp", "response_time_ms"]),
            (*RAW[5], ["status_code"]),
        ]


def test_backtest_trains_on_earlier_weeks_only(spark):
    rng = random.Random(3)
    rows = []
    for n in range(1200):
        week, ms = n // 300, rng.randrange(10, 400)
        status = 200 if week == 0 else rng.choice([500, 200]) if ms > 200 else 200
        rows.append((n, DAY + dt.timedelta(days=7 * week, minutes=n % 300), "u", f"/{n % 5}", status, ms))
    rows += [(9001, None, "u", "/", 500, 5), (9002, DAY, "u", "/", 500, None)]
    found = rows_of(reports.backtest_error_model(typed(spark, rows)))
    assert [r[:3] for r in found] == [((DAY + dt.timedelta(days=7 * w)).date(), 300 * w, 300) for w in (1, 2, 3)]
    assert found[0][3:] == (None, None, None)
    assert all(auc > 0.7 and not math.isnan(accuracy) for _, _, _, auc, accuracy, _ in found[1:])
    # Changing the last week leaves the model of the week before as it was.
    changed = [(*r[:4], 500, 1) if r[0] in range(900, 1200) else r for r in rows]
    assert rows_of(reports.backtest_error_model(typed(spark, changed)))[:2] == found[:2]
