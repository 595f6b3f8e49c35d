"""Jobs that carry state: what one run leaves, the next one finds.  All rows are made up."""

import datetime as dt
import tempfile

from herdbook.operators import changes, herd
from herdbook.plans import nightly
from herdbook.plans.apply import write_changes
from herdbook.schema import SCHEMAS, TABLES
from herdbook.streaming import jobs
from tests.builders import D, animal, post, ranch


def _arrive(spark, root, **tables):
    for name in TABLES:
        rows = spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
        rows.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_second_night_keeps_the_first_and_applies_late_posts_once(spark):
    root = tempfile.mkdtemp(prefix="ranch-")
    admin = (1, "Ana", "Paz", "apaz", True, True)
    _arrive(spark, root, staff=[admin], animals=[animal(1, "T1")],
            form_posts=[post(5, "staff_new", name="Luis", surname="Mora"), post(9, "animal_dead", target_id=1)])
    nightly.nightly_ranch_run(spark, root)
    _arrive(spark, root, animals=[animal(2, "T2")],
            form_posts=[post(3, "staff_new", name="Eva", surname="Rios"), post(5, "staff_new", name="Luis", surname="Mora")])
    paths = {r.dataset: r.path for r in nightly.nightly_ranch_run(spark, root).collect()}
    staff = spark.read.parquet(paths["tables/staff"]).collect()
    assert sorted(r.username for r in staff) == ["apaz", "erios", "lmora"]
    assert {r.animal_id: r.status_id for r in spark.read.parquet(paths["tables/animals"]).collect()} == {1: 3, 2: 1}
    assert [r.seq for r in spark.read.parquet(paths["verdicts"]).collect()] == [3]


def test_second_night_takes_changed_rows(spark):
    first, second = (ranch(spark, animals=rows, staff=[(1, "Ana", "Paz", "apaz", True, True)], form_posts=posts) for rows, posts in (
        ([animal(k, f"T{k}", weight=300.0) for k in (1, 2, 3, 4)], [post(5, "animal_dead", target_id=1), post(6, "animal_delete", target_id=3)]),
        ([animal(1, "T1", weight=310.0), animal(2, "T2", name="Lola", weight=300.0), animal(3, "T3", weight=320.0)], [])))
    last_run, night = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    nightly.write_snapshot(spark, first, last_run)
    nightly.write_tables(nightly.form_posts_apply(first)[0] | {"form_posts": first.form_posts}, f"{last_run}/tables")
    found = nightly._carried_forward(spark, nightly.write_snapshot(spark, second, night), last_run).animals.collect()
    # The post's status stays beside the corrected weight; the deleted animal and the one gone from the extracts stay away.
    assert sorted((r.animal_id, r.name, r.weight_kg, r.status_id) for r in found) == [(1, "Luna", 310.0, 3), (2, "Lola", 300.0, 1)]


def test_streams_resume_when_the_session_checkpoint_folder_changes(spark):
    root = tempfile.mkdtemp(prefix="land-")
    share = lambda key, cost: (key, 10.0, cost, D("2024-01-05"), 1, 7)
    write = lambda rows, name: spark.createDataFrame(rows, SCHEMAS["feedings"]).write.parquet(f"{root}/{name}")
    write([share(1, 2.0), share(2, 3.0)], "feedings.parquet")
    total = lambda: [(r.shares, r.cost) for r in jobs.feed_cost_stream_job(spark, root).collect()]
    before = spark.sparkContext.getCheckpointDir()
    assert total() == [(2, 5.0)]
    # A new application has another checkpoint folder of its own.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-"))
    try:
        assert total() == [(2, 5.0)]
        write([share(2, 3.0), share(3, 4.0)], "feedings-2024-06.parquet")
        assert total() == [(3, 9.0)]
    finally:
        spark.sparkContext.setCheckpointDir(before)


def test_sister_forms_claim_keys_across_batches(spark):
    land, home = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="home-")
    typed = dict(name="Luna", breed_id="3", born_on="2023-05-01", color="pinto", size_m="1.2", weight_kg="250",
                 origin_id="1", photo_url="photos/a.jpg", tag="X1")
    stored = ranch(spark, animals=[animal(1, "T1")])

    def run(*posts):
        spark.createDataFrame(list(posts), SCHEMAS["form_posts"]).coalesce(1).write.mode("append").parquet(f"{land}/form_posts")
        source = jobs.table_stream(spark, land, "form_posts", fmt="parquet_dir")
        found = jobs.form_posts_validation_stream(spark, source, stored, f"{home}/ckpt", f"{home}/out")
        return {r.seq: r.reject_reason for r in found.collect()}

    assert run(post(1, "animal_new", **typed)) == {1: None}
    assert run(post(2, "animal_edit", target_id=1, **typed)) == {1: None, 2: "tag_taken"}
    # The only accepted edit loses its tag to an earlier post that comes late: it is in one table alone.
    other = typed | {"tag": "T9"}
    assert run(post(7, "animal_edit", target_id=1, **other))[7] is None
    assert run(post(5, "animal_new", **other))[7] == "tag_taken"
    seqs = lambda name: {r.seq for r in spark.read.parquet(f"{home}/out/{name}").collect()}
    assert (seqs("accepted"), seqs("quarantine")) == ({1, 5}, {2, 7})


def test_delete_without_a_target_is_quarantined(spark):
    t = ranch(spark, animals=[animal(1, "T1")], form_posts=[post(1, "animal_delete"), post(2, "animal_delete", target_id=1)])
    found = changes.delete_animals(t)
    assert [(r.seq, r.reject_reason) for r in found.rejects.collect()] == [(1, "unknown")]


def test_search_takes_a_backslash_as_it_is(spark):
    t = ranch(spark, animals=[animal(1, "T1", name="a\\b"), animal(2, "T2", name="ab")])
    assert [r.animal_id for r in herd.animal_search(t, "a\\b").collect()] == [1]


def test_edit_to_bought_after_a_purchase_awaits_a_record_again(spark):
    when = dt.date(2024, 1, 5)
    typed = dict(name="Luna", breed_id="3", born_on="2023-05-01", color="pinto", size_m="1.2", weight_kg="250", origin_id="2", tag="T1")
    t = ranch(spark, animals=[animal(1, "T1", origin_id=2, is_assigned=False)], counterparties=[(4, "Eva", "Rios", None, "1", "R1", 1)],
              form_posts=[post(1, "purchase_new", kind="single", traded_on=str(when), counterparty_id="4", amount="100",
                               document_url="docs/a.pdf", animal_ids=[1]),
                          post(2, "animal_edit", target_id=1, **typed)])
    tables, log = nightly.form_posts_apply(t)
    assert {r.seq: r.reject_reason for r in log.collect()} == {1: None, 2: None}
    assert [r.is_assigned for r in tables["animals"].collect()] == [False]


def test_voided_purchase_reads_back_from_its_written_tables(spark):
    trade = (8, "purchase", dt.date(2024, 1, 5), 1, 100.0, None, 1, 4)
    t = ranch(spark, animals=[animal(1, "T1", origin_id=2)], trades=[trade], trade_lines=[(3, 8, 1)],
              form_posts=[post(1, "purchase_void", target_id=8), post(2, "purchase_void", target_id=99)])
    path = f"{tempfile.mkdtemp(prefix='run-')}/out"
    write_changes(spark, changes.void_purchases(t), path)
    assert spark.read.parquet(f"{path}/tables/trades").count() == 0
    assert spark.read.parquet(f"{path}/tables/trade_lines").count() == 0
    assert [r.is_assigned for r in spark.read.parquet(f"{path}/tables/animals").collect()] == [False]
    assert [r.seq for r in spark.read.parquet(f"{path}/quarantine").collect()] == [2]
