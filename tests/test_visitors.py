"""Visitor counts, funnels, outages, path templates and the daily rollup on small made-up logs."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os
import random

from tests.conftest import as_bag, rows_of
from tests.test_operations import RAW, at, typed
from trafficlens.operators import monitoring, outages, templates, visitors
from trafficlens.plans import catalog
from trafficlens.sources import daily_store


def test_unique_visitors_of_many(spark):
    rows = [(n, at(n % 3 * 1440), f"u{n % 40_000}", f"/{n % 2}", 200, 1) for n in range(120_000)]
    found = rows_of(visitors.unique_visitors(visitors.daily_visitor_sketches(typed(spark, rows))))
    assert all(abs(n - (40_000 if scope == "site" else 20_000)) < 2000 for _, _, scope, _, n in found)
    assert len(found) == 5 * 3  # three days, a week and a month for two paths and the site


def test_funnel_needs_different_requests_in_order(spark):
    paths = {"a": "/x /x/1 /y", "b": "/x /y /x", "c": "/y /x", "d": "/xx /x", "e": "/x /x /y/z"}
    rows = [(10 * k + n, at(0), user, path, None, 1) for k, (user, way) in enumerate(paths.items()) for n, path in enumerate(way.split())]
    rows += [(99, at(0), "f", "/x", 500, 1), (98, None, "f", "/x", 200, 1), rows[0]]
    log = typed(spark, rows)
    assert rows_of(visitors.funnel_conversion(log, ["/x", "/x", "/y"])) == [(1, "/x", 5, None), (2, "/x", 3, 0.6), (3, "/y", 2, 2 / 3)]
    assert rows_of(visitors.funnel_conversion(log, ["/no", "/x"])) == [(1, "/no", 0, None), (2, "/x", 0, None)]


def test_outages_of_busy_and_unnamed_paths(spark):
    rng = random.Random(5)
    rows = [(n, at(rng.randrange(60)), "u", rng.choice(["/a", "/b", None]), rng.choice([200, 500, 503]), 1) for n in range(400)]
    by_path = collections.defaultdict(list)
    for n, moment, _, path, status, _ in rows:
        by_path[path].append((moment, n, status >= 400))
    want = []
    for path, requests in by_path.items():
        requests.sort()
        run = []
        for k, (moment, n, failed) in enumerate([*requests, (None, None, False)]):
            if failed:
                run.append(k)
            elif run:
                if len(run) >= 4:
                    first, last = requests[run[0]], requests[run[-1]]
                    want.append((first[1], path, requests[run[0] - 1][0] if run[0] else None, first[0], last[0], moment, len(run)))
                run = []
    found = outages.path_outages(typed(spark, rows + rows[:50]), 4)
    assert as_bag(found.collect()) == as_bag(want) and want


def brute_templates(paths, limit):
    """Templates by recursion over the paths that share one so far."""
    found = {}

    def grow(rows, so_far):
        following = collections.defaultdict(list)
        for path, rest in rows:
            if rest:
                following[rest[0]].append((path, rest[1:]))
            else:
                found[path] = "/".join(so_far)
        wild = len([s for s in following if s]) > limit
        merged = collections.defaultdict(list)
        for segment, group in following.items():
            merged["*" if wild and segment else segment] += group
        for segment, group in merged.items():
            grow(group, [*so_far, segment])

    grow([(p, p.split("/")) for p in set(paths)], [])
    return found


def test_path_templates_equal_brute_force(spark):
    rng = random.Random(6)
    paths = {"/".join(rng.choices(["", "a", "b", "c", "*", "d", "é"], k=rng.randint(1, 6))) for _ in range(600)}
    table = spark.createDataFrame([(p,) for p in paths], "path string")
    for limit in (0, 2, 4, 1000):
        assert dict(rows_of(templates.path_templates(table, limit))) == brute_templates(paths, limit)


def test_template_figures_cover_the_log(spark, small_tables):
    rows = rows_of(catalog.typed_web_log(spark, small_tables).select("path", "status_code", "response_time_ms"))
    template = brute_templates([r[0] for r in rows if r[0] is not None], 20) | {None: None}
    groups = collections.defaultdict(list)
    for row in rows:
        groups[template[row[0]]].append(row)
    want = []
    for name, group in groups.items():
        errors, times = sum((r[1] or 0) >= 400 for r in group), [r[2] for r in group if r[2] is not None]
        want.append((name, len({r[0] for r in group} - {None}), len(group), errors, errors / len(group), sum(times) / len(times) if times else None))
    assert as_bag(catalog.path_templates(spark, small_tables).collect()) == as_bag(want)


def test_nothing_unusual_in_an_empty_log(spark):
    empty = typed(spark, [])
    assert rows_of(monitoring.seasonal_anomalies(empty)) == rows_of(outages.path_outages(empty)) == []
    assert rows_of(templates.traffic_by_template(empty)) == rows_of(visitors.visitor_retention(empty)) == []


def _files(folder):
    return {os.path.relpath(f, folder): os.path.getmtime(f) for f in glob.glob(f"{folder}/*/*.parquet")}


def test_rollup_rewrites_changed_days_only(spark, scratch):
    raw = "request_id long, timestamp string, user_id string, path string, status_code string, response_time_ms string"
    store, quarantine, rollup = (f"{scratch}/{name}" for name in ("store", "bad", "rollup"))

    def load(rows):
        days = daily_store.load_daily_log(spark.createDataFrame(rows, raw), store, quarantine)
        return daily_store.refresh_rollup(spark, store, rollup, days)

    fifth, sixth = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    assert set(load(RAW)) == {fifth, sixth, None}
    before = _files(rollup)
    assert load(RAW) == [] and _files(rollup) == before
    late = (9, "2026-01-05T23:00:00", "u9", "/a", "500", "8")
    # A load that stopped before its rollup is made good by the next one for that day.
    daily_store.load_daily_log(spark.createDataFrame([late], raw), store, quarantine)
    assert load([late]) == [fifth]
    assert {f for f in before if f not in _files(rollup)} == {f for f in before if "2026-01-05" in f}
    assert as_bag(daily_store.read_rollup(spark, rollup).collect()) == as_bag(
        [(fifth, "/a", 2, 1, 2, 20), (sixth, "/b", 1, 1, 0, 0), (None, "/c", 1, 0, 1, 7)]
    )


def test_forgotten_visitors_leave_no_trace(spark, scratch):
    raw = "request_id long, timestamp string, user_id string, path string, status_code string, response_time_ms string"
    store, quarantine = f"{scratch}/store", f"{scratch}/bad"
    batch = spark.createDataFrame(RAW, raw)
    daily_store.load_daily_log(batch, store, quarantine)
    before = _files(store)
    users = spark.createDataFrame([("u2",), ("u2",), ("nobody",), (None,), ("U1",)], "user_id string")
    for _ in range(2):
        daily_store.forget_visitors(users, store, quarantine)
        daily_store.load_daily_log(batch, store, quarantine)  # an old batch comes again
        kept = [(r["request_id"], r["user_id"]) for r in daily_store.read_daily_log(spark, store).collect()]
        assert sorted(kept) == [(1, "u1"), (2, "u1"), (3, None)]
        bad = [(r["request_id"], r["user_id"]) for r in daily_store.read_quarantine(spark, quarantine).collect()]
        assert sorted(bad) == [(4, None), (5, None)]
    same = {f for f, changed in _files(store).items() if before.get(f) == changed}
    assert same == {f for f in before if "2026-01" in f}  # only the day without a time held a listed visitor
    daily_store.forget_visitors(users.limit(0), store, quarantine)
