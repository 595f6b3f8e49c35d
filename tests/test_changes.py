# Names, tags, staff and counterparties in these tests are made up for the test.
import math

from pyspark.sql import functions as F

from herdbook.operators import changes as C
from herdbook.sources.tables import Ranch
from tests.builders import D, animal, post, ranch

EDIT = dict(name="Luna", breed_id="2", born_on="2020-01-01", color="negro", size_m="1.4", weight_kg="310",
            origin_id="1")


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_register_animals_adds_first_weighing_on_birth_date(spark):
    t = ranch(spark, animals=[animal(5, "A5")], weighings=[(9, D("2020-01-01"), 1.0, 20.0, None, 5, 1)],
              form_posts=[post(3, "animal_new", staff_id=2, **{**EDIT, "origin_id": "2"}, tag="N1", photo_url="p.jpg",
                               note=""),
                          post(4, "animal_new", **EDIT, tag="N2", photo_url="q.jpg", note="calm")])
    ch = C.register_animals(t)
    rows = by_key(ch.result, "seq")
    assert {r["animal_id"] for r in rows.values()} == {6, 7}
    assert rows[3]["animal_id"] < rows[4]["animal_id"]
    assert rows[3]["is_assigned"] is False and rows[4]["is_assigned"] is True
    assert rows[3]["note"] is None and rows[4]["note"] == "calm"
    w = by_key(ch.appended["weighings"], "animal_id")
    assert {r["weighing_id"] for r in w.values()} == {10, 11}
    assert w[rows[3]["animal_id"]]["weighed_on"] == D("2020-01-01") and w[rows[3]["animal_id"]]["staff_id"] == 2


def test_update_animals_keeps_old_photo_and_note_unless_typed(spark):
    t = ranch(spark, animals=[animal(1, "A1", photo="old.jpg", note="old", is_assigned=True)],
              form_posts=[post(1, "animal_edit", target_id=1, **EDIT, tag="A1", photo_url="new.jpg", note="n1"),
                          post(2, "animal_edit", target_id=1, **{**EDIT, "origin_id": "2"}, tag="A1b", photo_url="",
                               note=None)])
    row = C.update_animals(t).result.collect()[0]
    assert (row.photo_url, row.note, row.origin_id, row.is_assigned) == ("new.jpg", "n1", 2, False)


def test_toggle_staff_flips_once_per_distinct_post(spark):
    t = ranch(spark, staff=[(1, "Ad", "Min", "amin", True, True), (2, "Bo", "Ra", "bra", False, True)],
              form_posts=[post(1, "staff_toggle", target_id=1), post(2, "staff_toggle", target_id=1),
                          post(3, "staff_toggle", target_id=2), post(3, "staff_toggle", target_id=2),
                          post(4, "staff_toggle", target_id=7)])
    ch = C.toggle_staff(t)
    assert {r.staff_id: (r.toggles, r.is_active) for r in ch.result.collect()} == {1: (2, True), 2: (1, False)}
    assert [r.reject_reason for r in ch.rejects.collect()] == ["target"]


def test_register_staff_usernames(spark):
    t = ranch(spark, staff=[(1, "Ad", "Min", "amin", True, True)],
              form_posts=[post(1, "staff_new", name="Ana", surname="Min"), post(2, "staff_new", name="Álvaro",
                                                                                 surname="Pérez"),
                          post(3, "staff_new", name="Aurora", surname="Pérez"), post(4, "staff_new", name=" ",
                                                                                     surname="X")])
    ch = C.register_staff(t)
    got = sorted((r.seq, r.username, r.staff_id) for r in ch.result.collect())
    assert got == [(2, "ápérez", 2), (3, "apérez", 3)]
    assert {r.seq: r.reject_reason for r in ch.rejects.collect()} == {1: "taken", 4: "blank"}


def test_allocate_feed_shares_sum_back(spark):
    herd = [animal(i, f"A{i}") for i in range(1, 8)] + [animal(8, "A8", status_id=2)]
    t = ranch(spark, animals=herd, feed_lots=[(4, "Heno", 0.3, 100.0, D("2024-01-01"))],
              form_posts=[post(1, "feeding_new", fed_on="2024-03-01", lot_id="4", quantity_kg="10"),
                          post(2, "feeding_new", fed_on="2024-03-02", lot_id="4", quantity_kg="-3.5")])
    ch = C.allocate_feed(t)
    sums = {r.seq: (r.q, r.c, r.n) for r in ch.result.groupBy("seq").agg(
        F.sum("quantity_kg").alias("q"), F.sum("cost").alias("c"), F.count("*").alias("n")).collect()}
    price = float(spark.createDataFrame([(0.3,)], "p float").collect()[0].p)
    for seq, q in ((1, 10.0), (2, -3.5)):
        assert sums[seq][2] == 7
        assert math.isclose(sums[seq][0], q, abs_tol=7 * 5e-7)
        assert math.isclose(sums[seq][1], price * q, abs_tol=7 * 5e-7)
    ids = [r.feeding_id for r in ch.appended["feedings"].collect()]
    assert sorted(ids) == list(range(1, 15))


def test_allocate_feed_rejects_events_without_herd(spark):
    t = ranch(spark, animals=[animal(1, "A1", status_id=3)], feed_lots=[(4, "Heno", 0.3, 100.0, D("2024-01-01"))],
              form_posts=[post(1, "feeding_new", fed_on="2024-03-01", lot_id="4", quantity_kg="10")])
    ch = C.allocate_feed(t)
    assert ch.result.count() == 0
    assert [r.reject_reason for r in ch.rejects.collect()] == ["no_available_animals"]


def test_record_then_void_sale_restores_status(spark):
    t = ranch(spark, animals=[animal(1, "A1"), animal(2, "A2"), animal(3, "A3")],
              trades=[(10, "sale", D("2024-01-01"), 1, 5.0, "d.pdf", 1, 1)], trade_lines=[(20, 10, 3)],
              form_posts=[post(1, "sale_new", animal_ids=[1, 2], kind="lot", traded_on="2024-02-01",
                               counterparty_id="1", amount="900", document_url="docs/9.pdf")])
    sold = C.record_sales(t)
    header = sold.result.collect()[0]
    assert (header.trade_id, header.head_count) == (11, 2)
    assert sorted(r.line_id for r in sold.appended["trade_lines"].collect()) == [21, 22]
    after = Ranch.from_frames(spark, {
        "animals": sold.rewritten["animals"],
        "trades": t.trades.unionByName(sold.appended["trades"]),
        "trade_lines": t.trade_lines.unionByName(sold.appended["trade_lines"]),
        "form_posts": spark.createDataFrame([post(2, "sale_void", target_id=11)], t.form_posts.schema)})
    assert {r.animal_id: r.status_id for r in after.animals.collect()} == {1: 2, 2: 2, 3: 1}
    voided = C.void_sales(after)
    assert sorted(r.animal_id for r in voided.result.collect()) == [1, 2]
    restored = {r.animal_id: r.status_id for r in voided.rewritten["animals"].collect()}
    assert restored == {r.animal_id: r.status_id for r in t.animals.collect()}
    assert voided.rewritten["trades"].count() == 1 and voided.rewritten["trade_lines"].count() == 1


def test_receive_medicines_merges_receipts(spark):
    ok = dict(form_id="3", stock="5", price="20")
    t = ranch(spark, medicines=[(1, "Ivermectina")], medicine_packs=[(7, 50.0, 2, 10.0, 3, 1)],
              form_posts=[post(1, "medicine_new", name="Ivermectina", content="50", **ok),
                          post(2, "medicine_new", name="Oxitetraciclina", content="100", **ok),
                          post(3, "medicine_new", name="Oxitetraciclina", content="100", **{**ok, "stock": "2"}),
                          post(4, "medicine_new", name="Ivermectina", content="0", **ok)])
    ch = C.receive_medicines(t)
    got = {r.seq: (r.outcome, r.medicine_id, r.pack_id) for r in ch.result.collect()}
    assert got == {1: ("restocked", 1, 7), 2: ("created", 2, 8), 3: ("restocked", 2, 8), 4: ("created", 3, 9)}
    packs = {r.pack_id: (r.stock, r.price) for r in ch.rewritten["medicine_packs"].collect()}
    assert packs == {7: (7, 10.0), 8: (7, 20.0), 9: (5, 20.0)}


def test_delete_animals_outcomes(spark):
    t = ranch(spark, animals=[animal(1, "A1"), animal(2, "A2")], trade_lines=[(1, 1, 2)],
              feedings=[(1, 1.0, 1.0, D("2024-01-01"), 1, 1), (1, 1.0, 1.0, D("2024-01-01"), 1, 1),
                        (2, 1.0, 1.0, D("2024-01-02"), 1, 1)],
              weighings=[(1, D("2024-01-01"), 1.0, 100.0, None, 1, 1)],
              form_posts=[post(1, "animal_delete", target_id=1), post(2, "animal_delete", target_id=2),
                          post(3, "animal_delete", target_id=9)])
    ch = C.delete_animals(t)
    got = {r.animal_id: (r.outcome, r.feedings_removed, r.weighings_removed) for r in ch.result.collect()}
    assert got == {1: ("deleted", 2, 1), 2: ("blocked", 0, 0), 9: ("unknown", 0, 0)}
    assert [r.animal_id for r in ch.rewritten["animals"].collect()] == [2]
    assert ch.rewritten["feedings"].count() == 0


def test_record_weighings_last_entered_wins(spark):
    t = ranch(spark, animals=[animal(1, "A1", note="old")],
              form_posts=[post(1, "weighing_new", weighed_on="2024-05-01", animal_id="1", size_m="1.5",
                               weight_kg="300", note="fat"),
                          post(2, "weighing_new", weighed_on="2023-01-01", animal_id="1", size_m="1.2",
                               weight_kg="200", note=""),
                          post(3, "weighing_new", weighed_on="2024-05-01", animal_id="8", size_m="1.2",
                               weight_kg="200")])
    ch = C.record_weighings(t)
    row = ch.result.collect()[0]
    assert (row.size_m, row.weight_kg, row.note, row.weighings_added) == (1.2, 200.0, "fat", 2)
    assert [r.reject_reason for r in ch.rejects.collect()] == ["unknown_animal"]


def test_record_weighings_sets_the_herd_in_place(spark):
    weighed = post(1, "weighing_new", weighed_on="2024-05-01", animal_id="1", size_m="1.25", weight_kg="200", note="")
    t = ranch(spark, animals=[animal(1, "A1", note="old"), animal(1, "A1", note="old"), animal(2, "A2")], form_posts=[weighed])
    herd = C.record_weighings(t).rewritten["animals"]
    # A repeated row stays as often as it was.
    assert sorted((r.animal_id, r.size_m, r.weight_kg, r.note) for r in herd.collect()) == [
        (1, 1.25, 200.0, "old"), (1, 1.25, 200.0, "old"), (2, 1.5, 300.0, None)]
