"""End-to-end jobs: snapshot ingest, report exports, the nightly run, and result properties."""

import duckdb
import pytest
from pyspark.sql import functions as F

from herdbook.operators import trade
from herdbook.plans import ingest, nightly
from herdbook.runtime import new_run_dir
from herdbook.schema import TABLES
from herdbook.sources.tables import Ranch


def test_snapshot_holds_exactly_the_distinct_rows(spark, odd_dir):
    run = new_run_dir(spark, "test_ingest")
    checks = {r.table_name: r for r in ingest.ranch_snapshot_ingest(spark, odd_dir, run).collect()}
    snap = Ranch.open(spark, f"{run}/snapshot", fmt="parquet_dir")
    raw = Ranch.open(spark, odd_dir)
    for name in TABLES:
        kept = snap.table(name)
        assert kept.count() == checks[name].rows_kept
        assert kept.exceptAll(raw.table(name).distinct()).count() == 0
        assert raw.table(name).distinct().exceptAll(kept).count() == 0


def test_ledger_lines_regroup_to_the_ledger(spark, sf_small):
    t = Ranch.open(spark, sf_small)
    ledger = trade.sales_ledger(t)
    regrouped = (trade.ledger_lines(ledger, "sale").groupBy("trade_id")
                 .agg(F.sort_array(F.collect_list(F.struct("position", "line_id"))).alias("p")))
    original = ledger.select("trade_id", F.transform("animals", lambda a: a["line_id"]).alias("ids"))
    rows = regrouped.join(original, "trade_id").collect()
    assert len(rows) == ledger.count()
    for r in rows:
        assert [p.line_id for p in r.p] == r.ids
        assert [p.position for p in r.p] == list(range(1, len(r.ids) + 1))


def test_nightly_run_applies_each_post_once(spark, sf_small):
    first = {r.dataset: r.rows for r in nightly.nightly_ranch_run(spark, sf_small).collect()}
    con = duckdb.connect()
    posts = con.execute(f"SELECT COUNT(DISTINCT seq) FROM read_parquet('{sf_small}/form_posts.parquet')").fetchone()[0]
    assert first["verdicts"] == posts
    assert first["dashboard/headline"] == 1
    second = {r.dataset: r.rows for r in nightly.nightly_ranch_run(spark, sf_small).collect()}
    assert second["verdicts"] == 0


def test_applying_every_form_adds_no_duplicate_key(spark, sf_small):
    from herdbook.operators import quality
    raw = Ranch.open(spark, sf_small)
    tables, log = nightly.form_posts_apply(raw)
    after = Ranch(spark, None, frames=tables)

    def duplicates(t):
        return {(r.table_name, r.column_name): r.violations
                for r in quality.constraint_violations(t).filter(F.col("kind") == "duplicate_key").collect()}

    before = duplicates(raw)
    for key, count in duplicates(after).items():
        assert count <= before.get(key, 0), key
