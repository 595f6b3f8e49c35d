"""Removing what was entered twice.  All rows are made up."""

import datetime as dt

from herdbook.operators.cleaning import consolidate_medicines, remove_double_entries
from herdbook.operators.log import animal_record_history, apply_log
from herdbook.plans.history import herd_on, write_history
from herdbook.runtime import new_run_dir
from tests.builders import D, animal, post, ranch


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_double_entries_leave_their_note_and_are_removed_once(spark):
    day = D("2024-01-01")
    t = ranch(spark, weighings=[(3, day, 1.5, 300.0, "", 1, 1), (5, day, 1.5, 300.0, None, 1, 1), (8, day, 1.5, 300.0, "limps", 1, 1),
                                (9, day, 1.5, 300.0, "late", 1, 1), (4, day, 1.5, 301.0, None, 1, 1)],
              trade_lines=[(1, 7, 2), (2, 7, 2), (3, 7, 3)])
    removed, tables = remove_double_entries(t)
    assert rows(removed) == [("trade_lines", 2, 1), ("weighings", 5, 3), ("weighings", 8, 3), ("weighings", 9, 3)]
    assert {r.weighing_id: r.note for r in tables["weighings"].collect()} == {3: "limps", 4: None}
    assert rows(tables["trade_lines"]) == [(1, 7, 2), (3, 7, 3)]
    assert remove_double_entries(t.with_tables(**tables))[0].isEmpty()


def test_medicines_merge_by_name_and_contents(spark):
    t = ranch(spark, medicines=[(1, " Ivér "), (2, "IVÉR"), (3, "Iver"), (4, "ivér"), (5, "ivér")],
              medicine_packs=[(1, 10.0, 1, 5.0, 1, 2), (2, 10.0, 2, 6.0, 1, 1), (3, 10.0, 4, 7.0, 2, 1), (4, 20.0, 1, 1.0, 1, 4), (5, 10.0, 9, 9.0, 1, 77)],
              treatments=[(1, "5 ml", D("2024-01-01"), "x", 2, 1, 1), (2, "5 ml", D("2024-01-01"), "x", 4, 1, 1), (3, "5 ml", D("2024-01-01"), "x", 88, 1, 1)])
    removed, tables = consolidate_medicines(t)
    assert rows(removed) == [(2, 1, 1, 1)]
    assert {r.pack_id: (r.stock, r.price, r.medicine_id) for r in tables["medicine_packs"].collect()} == {1: (7, 5.0, 1), 4: (1, 1.0, 4), 5: (9, 9.0, 77)}
    assert {r.treatment_id: r.medicine_id for r in tables["treatments"].collect()} == {1: 1, 2: 4, 3: 88}
    assert rows(tables["medicines"]) == [(1, " Ivér "), (3, "Iver"), (4, "ivér"), (5, "ivér")]
    assert consolidate_medicines(t.with_tables(**tables))[0].isEmpty()


def test_history_gives_the_herd_of_any_date(spark):
    at = lambda year: dt.datetime(year, 6, 1)
    record = dict(name="Sol", breed_id="2", born_on="2020-02-02", tag="N1", color="pinto", size_m="1.5", weight_kg="200", origin_id="1", photo_url="p.jpg")
    t = ranch(spark, animals=[animal(1, "A1"), animal(2, "A2")],
              form_posts=[post(1, "animal_new", posted_at=at(2021), **record), post(2, "animal_dead", target_id=1, posted_at=at(2022)),
                          post(3, "animal_delete", target_id=2, posted_at=at(2023)),
                          post(4, "weighing_new", posted_at=at(2023), weighed_on="2023-06-01", animal_id="3", size_m="1.6", weight_kg="400")])
    history = animal_record_history(t)
    path = f"{new_run_dir(spark, 'test_history')}/history"
    write_history(history, path)
    herd = lambda year: {r.animal_id: (r.status_id, r.weight_kg) for r in herd_on(spark, path, dt.datetime(year, 12, 1)).collect()}
    assert herd(2020) == {1: (1, 300.0), 2: (1, 300.0)}
    assert herd(2021) == {1: (1, 300.0), 2: (1, 300.0), 3: (1, 200.0)}
    assert herd(2022) == {1: (3, 300.0), 2: (1, 300.0), 3: (1, 200.0)}
    assert herd(2023) == {1: (3, 300.0), 3: (1, 400.0)}
    left = {r.animal_id for r in apply_log(t).tables["animals"].collect()}
    assert {r.animal_id for r in history.filter("valid_to IS NULL").collect()} == left
