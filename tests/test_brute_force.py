"""Operators checked against plain-Python brute force on small made-up inputs,
including odd rows (duplicates, NULLs, ties, day boundaries, a hot key)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque


from shipflow.operators import graph, lifecycle, quality, sessions
from tests.golden import events
from tests.streams import payload

BASE = dt.datetime(2024, 3, 1, 22, 0, 0)


def brute_sessions(points, gap=dt.timedelta(minutes=30)):
    by_key = defaultdict(list)
    for k, t in points:
        if k is not None and t is not None:
            by_key[k].append(t)
    out = []
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= gap:
                out.append((k, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last + gap, n))
    return sorted(out)


def test_sessions_match_brute_force_across_day_buckets(spark):
    rng = random.Random(3)
    points = []
    # A hot vehicle with an unbroken run over several days, others sparse; repeats and NULLs.
    t = BASE
    for _ in range(400):
        t += dt.timedelta(minutes=rng.choice([1, 5, 29, 29, 30, 31, 120]))
        points.append(("V-hot", t))
    for i in range(300):
        points.append((f"V-{i % 7}", BASE + dt.timedelta(minutes=rng.randrange(0, 6000))))
    points += [("V-hot", points[5][1])] * 3 + [(None, BASE), ("V-1", None)]
    df = spark.createDataFrame(points, "vehicle_id string, event_time timestamp")
    got = sorted(tuple(r) for r in sessions.activity_sessions(df).collect())
    assert got == brute_sessions(points)


def test_sessions_small_buckets_still_exact(spark):
    points = [("V-1", BASE + dt.timedelta(minutes=m)) for m in (0, 29, 58, 87, 150, 179, 300)]
    df = spark.createDataFrame(points, "vehicle_id string, event_time timestamp")
    got = sorted(tuple(r) for r in sessions.activity_sessions(df, bucket_seconds=1800).collect())
    assert got == brute_sessions(points)


def brute_reach(edges):
    adj = defaultdict(set)
    cities = set()
    for a, b in edges:
        if a is not None and b is not None and a != b:
            adj[a].add(b)
            cities |= {a, b}
    out = []
    for s in cities:
        seen = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen[v] = seen[u] + 1
                    q.append(v)
        out += [(s, t, h) for t, h in seen.items() if t != s]
    return sorted(out)


def test_city_reachability_matches_bfs(spark):
    rng = random.Random(5)
    names = [f"C{i}" for i in range(12)] + ["c0", None]
    lanes = [(rng.choice(names), rng.choice(names)) for _ in range(30)] + [("C1", "C1")]
    rows = [("SH-1", a, b, "V-1", 1.0, "Low", 10.0, "Delivered", None) for a, b in lanes]
    got = sorted(tuple(r) for r in graph.city_reachability(events(spark, rows)).collect())
    assert got == brute_reach(lanes)


def test_status_order_violations_count_pairs_with_repeats(spark):
    rows = [
        ("SH-1", None, None, None, None, None, None, "In Transit", "2024-03-01 09:00:00"),
        ("SH-1", None, None, None, None, None, None, "Delivered", "2024-03-01 08:00:00"),
        ("SH-1", None, None, None, None, None, None, "Delivered", "2024-03-01 08:00:00"),
        ("SH-1", None, None, None, None, None, None, "Shipment Created", "2024-03-01 09:00:00"),
        ("SH-2", None, None, None, None, None, None, "Shipment Created", "2024-03-01 09:00:00"),
        ("SH-2", None, None, None, None, None, None, "Delivered", "2024-03-01 09:00:00"),
        ("SH-3", None, None, None, None, None, None, "delivered", "2024-03-01 01:00:00"),
        ("SH-3", None, None, None, None, None, None, "In Transit", "2024-03-01 02:00:00"),
    ]
    got = sorted(tuple(r) for r in lifecycle.status_order_violations(events(spark, rows)).collect())
    # SH-1: each Delivered row is earlier than In Transit and Shipment Created: 2 x 2 pairs.
    assert got == [("SH-1", 4)]


def test_late_arrivals_match_running_maximum(spark):
    rng = random.Random(11)
    msgs = []
    for i in range(300):
        arrive = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=i * 7)
        lag = rng.choice([0, 1, 5, 12, 600, 3600 * 5])
        t = arrive - dt.timedelta(seconds=lag)
        text = t.strftime("%Y-%m-%d %H:%M:%S") if i % 17 else "oops"
        value = payload(("SH-1", "A", "B", "V-1", 1.0, "Low", 10.0, "In Transit", text))
        msgs.append((i, arrive, value, t if i % 17 else None))
    df = spark.createDataFrame([(i, a, v) for i, a, v, _ in msgs], "message_id long, msg_timestamp timestamp, value binary")
    got = sorted((r[0], r[3]) for r in quality.late_arrivals(df, 10.0).collect())
    want, best = [], None
    for i, _, _, t in sorted(msgs, key=lambda m: (m[1], m[0])):
        if t is not None and best is not None and (best - t).total_seconds() > 10:
            want.append((i, (best - t).total_seconds()))
        if t is not None:
            best = t if best is None else max(best, t)
    assert got == want


def test_longest_gaps_cross_buckets(spark):
    rng = random.Random(9)
    points = []
    for k in ("V-a", "V-b", "V-c"):
        t = BASE
        for _ in range(60):
            t += dt.timedelta(minutes=rng.choice([1, 10, 45, 300, 2000]))
            points.append((k, t))
    points += [("V-solo", BASE), ("V-solo", BASE), (None, BASE)]
    df = spark.createDataFrame(points, "vehicle_id string, event_time timestamp")
    got = sorted(tuple(r) for r in sessions.longest_gaps(df, bucket_seconds=3600).collect())
    want = []
    by = defaultdict(set)
    for k, t in points:
        if k is not None:
            by[k].add(t)
    for k, ts in by.items():
        ts = sorted(ts)
        pairs = list(zip(ts, ts[1:]))
        if pairs:
            a, b = max(pairs, key=lambda p: (p[1] - p[0], -p[0].timestamp()))
            want.append((k, (b - a).total_seconds() / 3600, a, b))
    assert got == sorted(want)
