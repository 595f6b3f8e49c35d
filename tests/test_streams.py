"""Streams over files that arrive between runs; every run is a restart from the checkpoint."""

# Names, tags, staff and counterparties in these tests are made up for the test.

import tempfile

from herdbook.schema import SCHEMAS
from herdbook.streaming import jobs as J
from herdbook.streaming.common import table_stream
from tests.builders import D, animal, post, ranch


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _feed_expected(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    out = {}
    for fid, q, c, d, lot, a in seen.values():
        k = (d.year, d.month)
        o = out.setdefault(k, [0.0, 0.0, 0, set()])
        o[0] += c
        o[1] += q
        o[2] += 1
        o[3].add(a)
    return {k: (round(v[0], 4), round(v[1], 4), v[2], len(v[3])) for k, v in out.items()}


def test_feed_cost_stream_counts_each_share_once_across_restarts(spark):
    land = tempfile.mkdtemp(prefix="land-")
    home = tempfile.mkdtemp(prefix="home-")
    first = [(1, 1.0, 2.0, D("2024-01-05"), 1, 10), (2, 1.0, 2.0, D("2024-01-05"), 1, 11),
             (3, 2.0, 4.0, D("2024-02-01"), 1, 10)]
    second = [(3, 2.0, 4.0, D("2024-02-01"), 1, 10), (4, 0.5, 1.0, D("2024-02-02"), 2, 12),
              (5, 3.0, 6.0, D("2021-07-01"), 2, 10)]  # a repeat and a row years late
    all_rows = []
    for batch in (first, second, second):
        _land(spark, land, "feedings", batch)
        all_rows += batch
        got = J.feed_cost_stream(spark, table_stream(spark, land, "feedings", fmt="parquet_dir"),
                                 f"{home}/ckpt", f"{home}/out")
        rows = {(r.year, r.month): (round(r.cost, 4), round(r.quantity_kg, 4), r.shares, r.animals)
                for r in got.collect()}
        assert rows == _feed_expected(all_rows)


def test_latest_weighing_stream_ignores_back_dated_arrivals(spark):
    land = tempfile.mkdtemp(prefix="land-")
    home = tempfile.mkdtemp(prefix="home-")
    _land(spark, land, "weighings", [(1, D("2024-03-01"), 1.5, 300.0, None, 7, 1),
                                     (2, D("2024-04-01"), 1.6, 320.0, None, 7, 1)])

    def run():
        return J.latest_weighing_stream(spark, table_stream(spark, land, "weighings", fmt="parquet_dir"),
                                        f"{home}/ckpt", f"{home}/out")

    assert [(r.animal_id, r.weighing_id, r.weighings_seen) for r in run().collect()] == [(7, 2, 2)]
    _land(spark, land, "weighings", [(9, D("2023-01-01"), 1.0, 100.0, None, 7, 1),
                                     (3, D("2024-04-01"), 1.7, 330.0, None, 7, 1),
                                     (4, D("2020-01-01"), 0.5, 40.0, None, 8, 1)])
    got = sorted((r.animal_id, r.weighing_id, r.weighed_on, r.weighings_seen) for r in run().collect())
    assert got == [(7, 3, D("2024-04-01"), 4), (8, 4, D("2020-01-01"), 1)]


def test_validation_stream_judges_in_seq_order_not_arrival_order(spark):
    land = tempfile.mkdtemp(prefix="land-")
    home = tempfile.mkdtemp(prefix="home-")
    ok = dict(name="Luna", breed_id="3", born_on="2023-05-01", color="pinto", size_m="1.2", weight_kg="250",
              origin_id="1", photo_url="photos/a.jpg", tag="X1")
    stored = ranch(spark, animals=[animal(1, "T1")])
    _land(spark, land, "form_posts", [post(2, "animal_new", **ok), post(5, "animal_dead", target_id=1)])

    def run():
        return J.form_posts_validation_stream(spark, table_stream(spark, land, "form_posts", fmt="parquet_dir"),
                                              stored, f"{home}/ckpt", f"{home}/out")

    first = {r.seq: (r.reject_reason, r.deliveries) for r in run().collect()}
    assert first == {2: (None, 1), 5: (None, 1)}
    _land(spark, land, "form_posts", [post(1, "animal_new", **ok), post(2, "animal_new", **ok),
                                      post(6, "animal_dead", target_id=44)])
    final = {r.seq: (r.reject_reason, r.deliveries) for r in run().collect()}
    assert final == {1: (None, 1), 2: ("tag_taken", 2), 5: (None, 1), 6: ("target", 1)}
    accepted = spark.read.parquet(f"{home}/out/accepted").collect()
    assert sorted(r.seq for r in accepted) == [1, 5]
    quarantine = spark.read.parquet(f"{home}/out/quarantine").collect()
    assert sorted((r.seq, r.reject_reason) for r in quarantine) == [(2, "tag_taken"), (6, "target")]


def test_daily_treatment_cost_stream_matches_batch(spark):
    land = tempfile.mkdtemp(prefix="land-")
    home = tempfile.mkdtemp(prefix="home-")
    packs = spark.createDataFrame([(1, 10.0, 1, 50.0, 1, 3)], SCHEMAS["medicine_packs"])
    rows = [(1, "2 ml", D("2024-01-01"), "fiebre", 3, 1, 10), (2, "dos ml", D("2024-01-01"), "fiebre", 3, 1, 11),
            (3, "1 ml", D("2024-01-02"), "tos", 9, 1, 10)]
    _land(spark, land, "treatments", rows[:2])
    J.daily_treatment_cost_stream(spark, table_stream(spark, land, "treatments", fmt="parquet_dir"), packs,
                                  f"{home}/ckpt", f"{home}/out")
    _land(spark, land, "treatments", rows[1:])
    got = J.daily_treatment_cost_stream(spark, table_stream(spark, land, "treatments", fmt="parquet_dir"), packs,
                                        f"{home}/ckpt", f"{home}/out")
    assert sorted(tuple(r) for r in got.collect()) == [(D("2024-01-01"), 2, 10.0, 1, 2),
                                                       (D("2024-01-02"), 1, 0.0, 1, 1)]
