# Names, tags, staff and counterparties in these tests are made up for the test.
from herdbook.operators import validation as V
from tests.builders import D, animal, post, ranch


def verdicts(df):
    return {r.seq: r.reject_reason for r in df.collect()}


ANIMAL_OK = dict(name="Luna", breed_id="3", born_on="2023-05-01", color="pinto", size_m="1.2", weight_kg="250",
                 origin_id="1", photo_url="photos/a.jpg")


def test_animal_posts_first_failing_rule_and_tag_claims(spark):
    t = ranch(spark,
              animals=[animal(1, "T1"), animal(2, "T2")],
              form_posts=[
                  post(1, "animal_new", **{**ANIMAL_OK, "tag": "T2"}),              # stored tag
                  post(2, "animal_edit", target_id=1, **{**ANIMAL_OK, "tag": "T1"}),  # own tag
                  post(3, "animal_new", **{**ANIMAL_OK, "tag": "N1"}),
                  post(4, "animal_new", **{**ANIMAL_OK, "tag": "N1"}),              # claimed by seq 3
                  post(5, "animal_new", **{**ANIMAL_OK, "tag": "N2", "color": "dark red"}),
                  post(6, "animal_new", **{**ANIMAL_OK, "tag": "N2"}),              # seq 5 fails color
                  post(7, "animal_new", **{**ANIMAL_OK, "tag": "N3", "breed_id": "١"}),
                  post(8, "animal_new", **{**ANIMAL_OK, "tag": "N4", "size_m": "1.2.3"}),
                  post(9, "animal_edit", target_id=99, **{**ANIMAL_OK, "tag": "N5"}),
                  post(10, "animal_new", **{**ANIMAL_OK, "tag": "  "}),
                  post(11, "animal_new", **{**ANIMAL_OK, "tag": "N6", "photo_url": ""}),
                  post(12, "animal_edit", target_id=2, **{**ANIMAL_OK, "tag": "N7", "photo_url": ""}),
                  post(12, "animal_edit", target_id=2, **{**ANIMAL_OK, "tag": "N7", "photo_url": ""}),
                  post(13, "animal_new", **{**ANIMAL_OK, "tag": "N8", "born_on": "2024-02-30"}),
                  post(14, "animal_new", **{**ANIMAL_OK, "tag": "N9", "origin_id": "3"}),
              ])
    got = verdicts(V.validate_animal_posts(t))
    assert got == {1: "tag_taken", 2: None, 3: None, 4: "tag_taken", 5: "color", 6: None, 7: "breed", 8: "size",
                   9: "target", 10: "tag_blank", 11: "photo", 12: None, 13: "born_on", 14: "origin"}


def test_tags_belong_to_the_record_that_claims_them(spark):
    edit = lambda seq, target, tag, **more: post(seq, "animal_edit", target_id=target, **{**ANIMAL_OK, "tag": tag, **more})
    t = ranch(spark, animals=[animal(1, "T1"), animal(2, "T2"), animal(3, "T3")],
              form_posts=[edit(1, 1, "N1"), edit(2, 1, "N1"), edit(3, 2, "N1"),    # both edits of one animal may carry the tag
                          post(4, "animal_new", **{**ANIMAL_OK, "tag": "T3"}),      # refused, so it claims nothing
                          edit(5, 3, "T3"), edit(6, 3, "T3")])
    assert verdicts(V.validate_animal_posts(t)) == {1: None, 2: None, 3: "tag_taken", 4: "tag_taken", 5: None, 6: None}


def test_feeding_duplicates_follow_seq_order(spark):
    t = ranch(spark,
              feed_lots=[(1, "Heno", 2.0, 100.0, D("2024-01-01")), (2, "Heno", 3.0, 100.0, D("2024-02-01")),
                         (3, "Sal", 1.0, 10.0, D("2024-01-01"))],
              feedings=[(1, 1.0, 3.0, D("2024-03-01"), 2, 1)],
              form_posts=[
                  post(1, "feeding_new", fed_on="2024-03-01", lot_id="2", quantity_kg="5"),   # stored
                  post(2, "feeding_new", fed_on="2024-03-02", lot_id="2", quantity_kg="abc"),
                  post(3, "feeding_new", fed_on="2024-03-02", lot_id="2", quantity_kg="-5"),  # first valid
                  post(4, "feeding_new", fed_on="2024-03-02", lot_id="2", quantity_kg="x"),   # after a valid one
                  post(5, "feeding_new", fed_on="2024-03-03", lot_id="1", quantity_kg="5"),   # not the current lot
                  post(6, "feeding_new", fed_on="2024-03-03", lot_id="0", quantity_kg="5"),
                  post(7, "feeding_new", fed_on="03/03/2024", lot_id="3", quantity_kg="5"),
                  post(8, "feeding_new", fed_on="2024-03-03", lot_id="3", quantity_kg="1.2.3"),
              ])
    assert verdicts(V.validate_feeding_posts(t)) == {
        1: "duplicate", 2: "quantity", 3: None, 4: "duplicate", 5: "not_current", 6: "lot", 7: "fed_on",
        8: "quantity"}


def test_counterparty_registry_claims(spark):
    ok = dict(type_id="1", name="Ana", surname="Ruiz", tax_id="001", registry_code="AB1")
    t = ranch(spark,
              counterparties=[(1, "Subasta", None, None, "X", "AB1", 2), (2, "Eva", "Gil", "555", "Y", "ZZ9", 1)],
              form_posts=[
                  post(1, "counterparty_new", **{**ok, "registry_code": "ZZ9"}),
                  post(2, "counterparty_edit", target_id=1, **{**ok, "type_id": "2", "surname": None}),
                  post(3, "counterparty_new", **{**ok, "registry_code": "ab1"}),
                  post(4, "counterparty_new", **{**ok, "registry_code": "ab1"}),
                  post(5, "counterparty_new", **{**ok, "registry_code": "A B"}),
                  post(6, "counterparty_new", **{**ok, "registry_code": "Q1", "surname": " "}),
                  post(7, "counterparty_new", **{**ok, "registry_code": "Q2", "type_id": "2", "surname": None}),
              ])
    assert verdicts(V.validate_counterparty_posts(t)) == {
        1: "registry_taken", 2: None, 3: None, 4: "registry_taken", 5: "registry_code", 6: "surname", 7: None}


def test_trade_posts_kinds(spark):
    ok = dict(traded_on="2024-01-01", counterparty_id="3", amount="100.5", document_url="docs/1.pdf")
    t = ranch(spark, form_posts=[
        post(1, "sale_new", animal_ids=[1], kind="single", **ok),
        post(2, "sale_new", animal_ids=[1, 2], kind="single", **ok),
        post(3, "purchase_new", animal_ids=[1], kind="lot", **ok),
        post(4, "purchase_new", animal_ids=[1, 2], kind="lot", **ok),
        post(5, "purchase_new", animal_ids=None, kind="lot", **ok),
        post(6, "sale_new", animal_ids=[1], kind="single", **{**ok, "amount": "1e400"}),
        post(7, "sale_new", animal_ids=[1], kind="single", **{**ok, "document_url": ""}),
    ])
    assert verdicts(V.validate_trade_posts(t)) == {1: None, 2: "animals", 3: "animals", 4: None, 5: "animals",
                                                   6: "amount", 7: "document"}


def test_one_verdict_per_distinct_post_on_odd_rows(spark, odd_dir):
    from pyspark.sql import functions as F

    from herdbook.sources.tables import Ranch
    t = Ranch.open(spark, odd_dir)
    posts = t.form_posts.select("seq", "form").distinct()
    checks = [(V.validate_animal_posts, ("animal_new", "animal_edit")),
              (V.validate_counterparty_posts, ("counterparty_new", "counterparty_edit")),
              (V.validate_feed_lot_posts, ("feed_lot_new", "feed_lot_edit")),
              (V.validate_feeding_posts, ("feeding_new",)),
              (V.validate_medicine_posts, ("medicine_new", "medicine_edit")),
              (V.validate_treatment_posts, ("treatment_new", "treatment_edit")),
              (V.validate_weighing_posts, ("weighing_new", "weighing_edit")),
              (V.validate_trade_posts, ("purchase_new", "sale_new"))]
    for validator, forms in checks:
        got = validator(t)
        assert got.count() == got.select("seq").distinct().count()
        want = {r.seq for r in posts.filter(F.col("form").isin(*forms)).collect()}
        assert {r.seq for r in got.collect()} == want, validator.__name__
    every = V.all_verdicts(t)
    assert every.count() == every.select("seq").distinct().count() == posts.select("seq").distinct().count()
