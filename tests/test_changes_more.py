# Names, tags, staff and counterparties in these tests are made up for the test.
import io
import tempfile
from contextlib import redirect_stdout

from herdbook.operators import changes as C
from herdbook.operators.log import voids_of
from herdbook.schema import SCHEMAS
from herdbook.streaming import jobs as J
from herdbook.streaming.common import table_stream
from tests.builders import D, animal, post, ranch


def test_update_medicines_renames_once_per_medicine(spark):
    ok = dict(form_id="4", content="20", stock="3", price="9.5")
    t = ranch(spark, medicines=[(1, "Viejo")], medicine_packs=[(1, 10.0, 1, 5.0, 2, 1), (2, 20.0, 1, 6.0, 2, 1)],
              form_posts=[post(1, "medicine_edit", target_id=1, name="Nuevo", **ok),
                          post(3, "medicine_edit", target_id=2, name="Último", **{**ok, "stock": "8"}),
                          post(2, "medicine_edit", target_id=1, name="Medio", **{**ok, "price": "7"}),
                          post(4, "medicine_edit", target_id=9, name="X", **ok)])
    ch = C.update_medicines(t)
    got = {r.pack_id: (r.medicine_name, r.stock, r.price) for r in ch.result.collect()}
    assert got == {1: ("Último", 3, 7.0), 2: ("Último", 8, 9.5)}
    assert [r.name for r in ch.rewritten["medicines"].collect()] == ["Último"]
    assert [r.reject_reason for r in ch.rejects.collect()] == ["target"]


def test_upsert_counterparties_inserts_and_overwrites(spark):
    ok = dict(type_id="2", name="Subasta", surname="X", phone="", tax_id="J1", registry_code="R1")
    t = ranch(spark, counterparties=[(5, "Old", None, "0505", "T", "R0", 2)],
              form_posts=[post(1, "counterparty_new", **ok),
                          post(2, "counterparty_edit", target_id=5, **{**ok, "registry_code": "R5", "phone": "0888"}),
                          post(3, "counterparty_edit", target_id=5, **{**ok, "registry_code": "R6", "name": "Newer",
                                                                       "phone": "0999"})])
    got = {r.seq: (r.counterparty_id, r.is_new, r.name, r.surname, r.phone) for r in
           C.upsert_counterparties(t).result.collect()}
    assert got == {1: (6, True, "Subasta", None, None), 3: (5, False, "Newer", None, "0999")}


def test_upsert_feed_lots_new_lots_take_keys_in_seq_order(spark):
    ok = dict(name="Heno", quantity_kg="100", unit_price="2.5", bought_on="2024-01-01")
    t = ranch(spark, feed_lots=[(7, "Heno", 1.0, 10.0, D("2023-01-01"))],
              form_posts=[post(5, "feed_lot_new", **ok), post(2, "feed_lot_new", **{**ok, "name": "Sal"}),
                          post(3, "feed_lot_new", **{**ok, "quantity_kg": "2.5"})])
    ch = C.upsert_feed_lots(t)
    assert {r.seq: r.lot_id for r in ch.result.collect()} == {2: 8, 5: 9}
    assert [r.reject_reason for r in ch.rejects.collect()] == ["quantity"]


def test_upsert_treatments_resolves_tags_to_lowest_id(spark):
    ok = dict(dose="5 ml", diagnosis="fiebre", disease_id="3", medicine_id="2", treated_on="2024-02-01")
    t = ranch(spark, animals=[animal(4, "T9"), animal(2, "T9"), animal(3, "T3")],
              treatments=[(10, "1 ml", D("2024-01-01"), "x", 1, 1, 3)],
              form_posts=[post(1, "treatment_new", tag="T9", **ok), post(2, "treatment_edit", target_id=10,
                                                                          tag="T3", **ok),
                          post(3, "treatment_new", tag="t9", **ok)])
    ch = C.upsert_treatments(t)
    got = {r.seq: (r.treatment_id, r.is_new, r.animal_id) for r in ch.result.collect()}
    assert got == {1: (11, True, 2), 2: (10, False, 3)}
    assert [r.reject_reason for r in ch.rejects.collect()] == ["unknown_tag"]


def test_update_weighings_keeps_size_and_overwrites_note(spark):
    t = ranch(spark, weighings=[(1, D("2024-01-01"), 1.5, 300.0, "old", 7, 1)],
              form_posts=[post(1, "weighing_edit", staff_id=4, target_id=1, weighed_on="2024-01-02", animal_id="8",
                               weight_kg="310", note="")])
    row = C.update_weighings(t).result.collect()[0]
    assert (row.weighed_on, row.animal_id, row.size_m, row.weight_kg, row.note, row.staff_id) == (
        D("2024-01-02"), 8, 1.5, 310.0, "", 4)


def test_voids_meet_only_the_lots_fed_on_their_day(spark):
    days = [f"2024-03-{d:02d}" for d in range(1, 31)]
    t = ranch(spark, feed_lots=[(lot, "Heno", 1.0, 10.0, D("2024-01-01")) for lot in range(1, 31)],
              feedings=[(1, 1.0, 1.0, D("2024-03-01"), 7, 1), (2, 1.0, 1.0, D("2024-03-01"), 7, 2), (3, 1.0, 1.0, D("2024-03-09"), 8, 1)])
    voids = spark.createDataFrame([(2 * i + k, D(day), "Heno") for i, day in enumerate(days) for k in (1, 2)], "seq long, fed_on date, name string")
    assert sorted(map(tuple, C.voided_events(t, voids).collect())) == [(D("2024-03-01"), 7, 1), (D("2024-03-09"), 8, 17)]


def test_void_feedings_covers_every_lot_of_the_name(spark):
    t = ranch(spark, feed_lots=[(1, "Heno", 1.0, 1.0, D("2024-01-01")), (2, "Heno", 1.0, 1.0, D("2024-01-02")),
                                (3, "heno", 1.0, 1.0, D("2024-01-02"))],
              feedings=[(1, 1.0, 1.0, D("2024-03-01"), 1, 1), (2, 1.0, 1.0, D("2024-03-01"), 2, 1),
                        (2, 1.0, 1.0, D("2024-03-01"), 2, 1), (3, 1.0, 1.0, D("2024-03-01"), 3, 1),
                        (4, 1.0, 1.0, D("2024-03-02"), 1, 1)],
              form_posts=[post(2, "feeding_void", fed_on="2024-03-01", name="Heno"),
                          post(1, "feeding_void", fed_on="2024-03-01", name="Heno"),
                          post(3, "feeding_void", fed_on="2024-3-01", name="Heno")])
    ch = C.void_feedings(t)
    assert sorted((r.feeding_id, r.seq) for r in ch.result.collect()) == [(1, 1), (2, 1)]
    assert sorted(r.feeding_id for r in ch.rewritten["feedings"].collect()) == [3, 4]
    assert [r.reject_reason for r in ch.rejects.collect()] == ["invalid"]


def _plan(df, spark):
    """The physical plan without the broadcasts that only small tables get."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with redirect_stdout(io.StringIO()) as out:
            df.select("*").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    return out.getvalue()


def test_few_deletions_leave_the_records_where_they_lie(spark):
    t = ranch(spark, animals=[animal(1, "A1"), animal(2, "A2")], feedings=[(i, 1.0, 1.0, D("2024-03-01"), 7, i) for i in (1, 2)],
              form_posts=[post(1, "animal_delete", target_id=1)])
    ch = C.delete_animals(t)
    for name in ("animals", "feedings", "treatments", "weighings"):
        assert "Exchange hashpartitioning" not in _plan(ch.rewritten[name], spark)
    assert [r.animal_id for r in ch.rewritten["feedings"].collect()] == [2]


def test_voids_in_a_log_follow_the_names_that_lots_had(spark):
    events = spark.createDataFrame([(D("2024-03-01"), 7), (D("2024-03-02"), 8)], "fed_on date, lot_id long")
    lots = spark.createDataFrame([(7, "Heno", -1, 5), (7, "Sal", 5, None), (8, "Heno", -1, None), (9, "Heno", -1, None)],
                                 "lot_id long, name string, since long, until long")
    voids = spark.createDataFrame([(seq, D("2024-03-01"), "Heno") for seq in (3, 4, 6)], "seq long, fed_on date, name string")
    assert [(r.lot_id, sorted(r.voids)) for r in voids_of(events, lots, voids).collect()] == [(7, [3, 4])]


def test_mark_dead_and_purchases(spark):
    ok = dict(traded_on="2024-01-01", counterparty_id="1", amount="100", document_url="d.pdf")
    t = ranch(spark, animals=[animal(1, "A1", status_id=2), animal(2, "A2", is_assigned=False, origin_id=2)],
              form_posts=[post(1, "animal_dead", target_id=1), post(2, "animal_dead", target_id=1),
                          post(3, "animal_dead", target_id=5),
                          post(4, "purchase_new", animal_ids=[2, 9], kind="lot", **ok)])
    dead = C.mark_dead(t)
    assert [(r.animal_id, r.previous_status_id, r.status_id) for r in dead.result.collect()] == [(1, 2, 3)]
    bought = C.record_purchases(t)
    header = bought.result.collect()[0]
    assert (header.head_count, header.side, list(header.animal_ids)) == (2, "purchase", [2, 9])
    assert {r.animal_id: r.is_assigned for r in bought.rewritten["animals"].collect()} == {1: True, 2: True}


def test_stream_apply_applies_each_post_once_across_restarts(spark):
    land = tempfile.mkdtemp(prefix="land-")
    tables = tempfile.mkdtemp(prefix="tables-")
    home = tempfile.mkdtemp(prefix="home-")
    spark.createDataFrame([(1, "Ad", "Min", "amin", True, True)], SCHEMAS["staff"]).write.parquet(
        f"{tables}/staff.parquet")
    for name in SCHEMAS:
        if name != "staff":
            spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tables}/{name}.parquet")

    def land_posts(rows):
        spark.createDataFrame(rows, SCHEMAS["form_posts"]).coalesce(1).write.mode("append").parquet(
            f"{land}/form_posts")

    def run():
        return J.form_posts_stream_apply(spark, table_stream(spark, land, "form_posts", fmt="parquet_dir"), tables,
                                         f"{home}/ckpt", f"{home}/out")

    land_posts([post(1, "staff_new", name="Ana", surname="Ruiz")])
    assert [(r.seq, r.reject_reason) for r in run().collect()] == [(1, None)]
    land_posts([post(1, "staff_new", name="Ana", surname="Ruiz"), post(2, "staff_new", name="Abel", surname="Ruiz"),
                post(3, "staff_toggle", target_id=1)])
    log = sorted((r.seq, r.reject_reason, r.batch_id) for r in run().collect())
    assert log == [(1, None, 0), (2, "taken", 1), (3, None, 1)]
    latest = spark.read.parquet(f"{home}/out/snapshots/batch=1/staff")
    assert sorted((r.username, r.is_active) for r in latest.collect()) == [("amin", False), ("aruiz", True)]


def test_apply_settles_status_by_the_last_post_of_any_kind(spark):
    from herdbook.plans import nightly
    ok = dict(traded_on="2024-01-01", counterparty_id="1", amount="100", document_url="d.pdf")
    t = ranch(spark, animals=[animal(1, "A1"), animal(2, "A2"), animal(3, "A3", status_id=2)],
              trades=[(7, "sale", D("2023-01-01"), 1, 50.0, "x.pdf", 1, 1)], trade_lines=[(1, 7, 3)],
              staff=[(1, "Ad", "Min", "amin", True, True)], counterparties=[(1, "Sub", None, None, "T", "R", 2)],
              form_posts=[post(1, "animal_dead", target_id=1), post(2, "sale_new", animal_ids=[1], kind="single", **ok),
                          post(3, "sale_new", animal_ids=[2], kind="single", **ok),
                          post(4, "animal_dead", target_id=2),
                          post(5, "animal_dead", target_id=3), post(6, "sale_void", target_id=7)])
    tables, log = nightly.form_posts_apply(t)
    assert {r.animal_id: r.status_id for r in tables["animals"].collect()} == {1: 2, 2: 3, 3: 1}
    assert {r.seq for r in log.filter("reject_reason IS NULL").collect()} == {1, 2, 3, 4, 5, 6}
