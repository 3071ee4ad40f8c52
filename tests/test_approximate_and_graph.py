"""Jobs without an exact SQL statement, checked against brute force or held-out quality:
sketches against exact counts, route graph against Dijkstra and union-find, the approval
model against its AUC."""

from __future__ import annotations

import heapq
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadledger.operators import graph, sketches
from roadledger.plans import jobs
from roadledger.sources.tables import Tables


@pytest.fixture(scope="module")
def legs_pdf(spark, small_dir):
    return jobs.trip_legs_for(Tables(spark, small_dir), jobs.EVERY_DAY).toPandas()


def test_distinct_travellers_within_error(spark, small_dir, legs_pdf):
    est = jobs.approx_distinct_travellers(spark, small_dir).toPandas()
    legs_pdf = legs_pdf.assign(jalali_month=legs_pdf.work_date.str[:7])
    exact = legs_pdf.groupby(["to_post", "jalali_month"]).employee_id.nunique().rename("exact")
    both = est.set_index(["to_post", "jalali_month"]).join(exact, how="outer")
    assert both.est_employees.notna().all() and both.exact.notna().all()
    err = (both.est_employees - both.exact).abs()
    small = both.exact < 20
    assert (err[small] <= 2).all()
    assert (err[~small] <= 0.10 * both.exact[~small]).all()
    assert ((err <= 0.05 * both.exact) | small).mean() >= 0.95


def test_distance_quantiles_within_rank_error(spark, small_dir, legs_pdf):
    got = jobs.approx_distance_quantiles(spark, small_dir).toPandas()
    legs_pdf = legs_pdf.assign(jalali_month=legs_pdf.work_date.str[:7])
    for row in got.itertuples():
        group = legs_pdf[(legs_pdf.band == row.band) & (legs_pdf.jalali_month == row.jalali_month)]
        values = sorted(group.distance)
        n = len(values)
        assert row.n_legs == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = q * n
            assert ranks and min(abs(r - target) for r in ranks) <= slack + 1


def test_frequent_routes_never_overcount(spark, small_dir, legs_pdf):
    legs = jobs.trip_legs_for(Tables(spark, small_dir), jobs.EVERY_DAY)
    exact = Counter(zip(legs_pdf.from_post, legs_pdf.to_post))
    n = len(legs_pdf)
    for k in (5, 50):
        found = sketches.frequent_routes(sketches.route_summaries(legs, k), k)
        est = {(r.from_post, r.to_post): r.est for r in found.collect()}
        for key, count in exact.items():
            e = est.get(key, 0)
            assert e <= count and count - e <= n / (k + 1)


def test_top_routes_threshold(spark, small_dir, legs_pdf):
    got = {(r.from_post, r.to_post): r.est_legs for r in jobs.approx_top_routes(spark, small_dir).collect()}
    exact = Counter(zip(legs_pdf.from_post, legs_pdf.to_post))
    n = len(legs_pdf)
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
    for key, e in got.items():
        assert exact[key] >= 0.009 * n and e <= exact[key] and exact[key] - e <= 0.001 * n


def _dijkstra(edges, source):
    best = {source: (0, 0)}
    heap = [(0, 0, source)]
    while heap:
        km, hops, node = heapq.heappop(heap)
        if best.get(node, (float("inf"), 0)) < (km, hops):
            continue
        for nxt, w in edges[node].items():
            cand = (km + w, hops + 1)
            if cand < best.get(nxt, (float("inf"), 0)):
                best[nxt] = cand
                heapq.heappush(heap, (cand[0], cand[1], nxt))
    return best


def test_shortest_distance_matches_dijkstra(spark, small_dir):
    t = Tables(spark, small_dir)
    routes = t.routes.toPandas()
    forms = t.work_forms.select("from_post", "to_post").toPandas()
    edges = defaultdict(dict)
    for r in routes.dropna(subset=["distance"]).itertuples():
        w = int(r.distance)
        edges[r.from_post][r.to_post] = min(w, edges[r.from_post].get(r.to_post, w))
    stored = set(zip(routes.from_post, routes.to_post))
    targets = {
        (a, b) for a, b in zip(forms.from_post, forms.to_post)
        if pd.notna(a) and pd.notna(b) and a != b and (a, b) not in stored
    }
    got = {(r.from_post, r.to_post): (r.km, r.hops) for r in jobs.route_shortest_distance(spark, small_dir).collect()}
    assert set(got) == targets
    for a, b in targets:
        best = _dijkstra(edges, a).get(b)
        assert got[(a, b)] == (best if best else (None, None))


def test_components_match_union_find(spark, small_dir):
    t = Tables(spark, small_dir)
    routes = t.routes.toPandas()
    nodes = set(t.posts.toPandas().post_id) | set(routes.from_post) | set(routes.to_post)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in routes.itertuples():
        a, b = find(r.from_post), find(r.to_post)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.post_id: (r.component, r.size) for r in jobs.post_route_components(spark, small_dir).collect()}
    assert got == want


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(lbl for _, lbl in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_approval_model_quality(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.mission_approval_model(spark, tables_dir)
    truth = (
        Tables(spark, tables_dir).missions.select("mission_id", "approve").distinct()
        .where(F.col("approve").isin(0, 1) & (F.pmod("mission_id", F.lit(5)) == 0))
    )
    rows = scored.join(truth, "mission_id").collect()
    assert len(rows) == truth.count() == scored.count()
    assert all(0.0 <= r.p_approve <= 1.0 for r in rows)
    assert _auc([r.approve for r in rows], [r.p_approve for r in rows]) >= 0.65


def test_a_search_round_writes_its_paths_once(spark, monkeypatch):
    written = []
    save = graph.RoundStore.save
    monkeypatch.setattr(graph.RoundStore, "save", lambda store, df: written.append(1) or save(store, df))
    # A chain of five posts, and a direct road as long as two steps of it.
    edges = spark.createDataFrame(
        [(1, 2, 10), (2, 3, 0), (3, 4, 10), (4, 5, 10), (1, 4, 20)], "from_post long, to_post long, weight long"
    )
    targets = spark.createDataFrame([(1, 5), (1, 4), (5, 1)], "source long, node long")
    found = {(r.source, r.node): (r.km, r.hops) for r in graph.shortest_distances(spark, edges, targets).collect()}
    assert found[1, 5] == (30, 2) and found[1, 4] == (20, 1) and (5, 1) not in found
    assert len(written) <= 5  # the edges, the starting points and three rounds


def test_long_ways_take_a_round_for_each_block_of_posts(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_NODES", 8)
    written = []
    save = graph.RoundStore.save
    monkeypatch.setattr(graph.RoundStore, "save", lambda store, df: written.append(1) or save(store, df))
    # Two chains of twelve posts whose ids alternate, so that ways cross all blocks, and some short cuts.
    roads = [(i, i + 2, 5 + i % 3) for i in range(22)] + [(20, 2, 4), (3, 15, 30), (0, 8, 24), (9, 1, 0)]
    edges = spark.createDataFrame(roads, "from_post long, to_post long, weight long")
    pairs = [(a, b) for a in range(24) for b in range(24)]
    targets = spark.createDataFrame(pairs, "source long, node long")
    found = {(r.source, r.node): (r.km, r.hops) for r in graph.shortest_distances(spark, edges, targets).collect()}
    links = defaultdict(dict)
    for a, b, km in roads:
        links[a][b] = km
    assert found == {(a, b): best for a in range(24) for b, best in _dijkstra(links, a).items()}
    assert len(written) <= 2 + 2 * 3  # the posts, their roads and two for each block
