"""Approximations within their stated error, tracing against brute force, attachments, models."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from herdbook.operators import approx, attachments, models, tracing
from herdbook.sources.tables import Ranch
from tests.builders import D, animal, ranch


@pytest.fixture(scope="module")
def mid(spark, sf_mid):
    return Ranch.open(spark, sf_mid)


def test_weight_quantiles_ranks_within_tolerance(spark, mid, sf_mid):
    got = {r.breed_id: r for r in approx.weight_quantiles_approx(mid).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT breed_id, CAST(weight_kg AS DOUBLE) FROM read_parquet('{sf_mid}/animals.parquet') "
                       "WHERE status_id = 1").fetchall()
    groups = defaultdict(list)
    for b, w in rows:
        groups[b].append(w)
    assert set(got) == set(groups)
    for b, ws in groups.items():
        ws.sort()
        n = len(ws)
        assert got[b].head_count == n
        for q, v in ((0.1, got[b].p10_kg), (0.5, got[b].p50_kg), (0.9, got[b].p90_kg)):
            ranks = [i + 1 for i, w in enumerate(ws) if w == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_animals_fed_within_error(spark, mid, sf_mid):
    got = {r.lot_id: (r.animals_est, r.shares) for r in approx.distinct_animals_fed_approx(mid).collect()}
    con = duckdb.connect()
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        f"SELECT lot_id, COUNT(DISTINCT animal_id), COUNT(DISTINCT feeding_id) "
        f"FROM read_parquet('{sf_mid}/feedings.parquet') GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    within5 = 0
    for lot, (animals, shares) in exact.items():
        assert got[lot][1] == shares
        err = abs(got[lot][0] - animals) / animals
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_frequent_diagnoses_keys_and_counts(spark):
    # Made-up diagnoses for the test.
    texts = ["Fiebre"] * 60 + ["FIEBRE "] * 20 + [" tos"] * 15 + ["cojera"] * 4 + [f"raro {i}" for i in range(401)]
    rows = [(i + 1, "1 ml", D("2024-01-01"), t, 1, 1, 1) for i, t in enumerate(texts)]
    t = ranch(spark, treatments=rows)
    got = {r.diagnosis_key: r.count_est for r in approx.frequent_diagnoses_approx(t).collect()}
    assert got == {"fiebre": 80, "tos": 15}


def _bfs(edges, seeds, hops):
    by_animal, by_event = defaultdict(set), defaultdict(set)
    for a, e in edges:
        by_animal[a].add(e)
        by_event[e].add(a)
    dist = {s: 0 for s in seeds}
    frontier = set(seeds)
    for h in range(1, hops + 1):
        nxt = {b for a in frontier for e in by_animal[a] for b in by_event[e]} - set(dist)
        for b in nxt:
            dist[b] = h
        frontier = nxt
    return dist


def test_exposure_tracing_matches_brute_force(spark):
    feed = [(1, 1.0, 1.0, D("2024-06-01"), 1, 1), (2, 1.0, 1.0, D("2024-06-01"), 1, 2),
            (3, 1.0, 1.0, D("2024-06-02"), 2, 2), (4, 1.0, 1.0, D("2024-06-02"), 2, 3),
            (5, 1.0, 1.0, D("2024-06-03"), 1, 3), (6, 1.0, 1.0, D("2024-06-03"), 1, 4),
            (7, 1.0, 1.0, D("2024-06-04"), 1, 4), (8, 1.0, 1.0, D("2024-06-04"), 1, 5),
            (9, 1.0, 1.0, D("2023-01-01"), 1, 1), (10, 1.0, 1.0, D("2023-01-01"), 1, 9)]
    treat = [(1, "1 ml", D("2024-06-10"), "x", 1, 1, 1), (2, "1 ml", D("2024-06-10"), "x", 1, 2, 7)]
    t = ranch(spark, feedings=feed, treatments=treat)
    got = {r.animal_id: r.hops_away for r in tracing.exposure_tracing(t, 1, "2024-06-15", 30, 2).collect()}
    edges = [(a, (d, lot)) for _, _, _, d, lot, a in feed if d >= D("2024-05-16")]
    assert got == _bfs(edges, {1}, 2)
    assert got == {1: 0, 2: 1, 3: 2}


def test_attachment_catalog_links_files(spark, sf_small):
    stored = lambda key, url, size: (key, url, size, dt.datetime(2024, 1, key))
    t = ranch(spark, animals=[animal(1, "A1", photo="photos/a.jpg"), animal(2, "A2", photo="photos/b.jpg"),
                              animal(3, "A3", photo=" ")],
              trades=[(5, "sale", D("2024-01-01"), 1, 1.0, None, 1, 1)],
              attachments=[stored(1, "photos/a.jpg", 12), stored(2, "photos/a.jpg", 19), stored(3, "photos/c.jpg", 7)])
    rows = attachments.attachment_catalog(t).collect()
    got = {(r.record_kind, r.record_id): (r.status, r.file_bytes) for r in rows}
    assert len(rows) == 4
    assert got == {("animal_photo", 1): ("linked", 19), ("animal_photo", 2): ("missing_file", None),
                   ("animal_photo", 3): ("no_url", None), ("trade_sale_document", 5): ("no_url", None)}
    found = {r.status: r["count"] for r in attachments.attachment_catalog_job(spark, sf_small).groupBy("status").count().collect()}
    assert found["linked"] > 10 * found.get("missing_file", 0)


def test_growth_model_holdout_error(spark, mid):
    err = models.growth_holdout_error(mid).collect()[0]
    assert err.weighings > 0 and err.mdape <= 0.15
    preds = models.weight_growth_model(mid)
    assert preds.filter(F.col("predicted_weight_kg").isNull()).count() == 0
    assert preds.count() == mid.animals.filter("status_id = 1").count()


def test_mortality_model_holdout_auc(spark, mid):
    scores = models.mortality_risk_scores(mid)
    held = scores.filter(F.col("animal_id") % models.RISK_HOLDOUT == 0)
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(held)
    assert auc >= 0.65
    assert scores.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
