"""Applying a whole log at once against a replay that takes one post after the other.  All posts are made up."""

import random

import pytest

from herdbook.operators.log import apply_log
from tests.builders import D, animal, post, ranch

DAYS = [f"2024-03-0{k}" for k in range(1, 4)]
STORED = dict(
    animals=[animal(k, f"T{k}", status_id=1 + (k == 5), note="old" if k == 1 else None) for k in range(1, 7)],
    weighings=[(k, D("2020-01-01"), 1.5, 300.0, None, k, 1) for k in range(1, 7)],
    feed_lots=[(1, "Heno", 2.0, 100.0, D("2024-01-01")), (2, "Sal", 4.0, 10.0, D("2024-01-01"))],
    feedings=[(k, 1.0, 2.0, D(DAYS[0]), 1, k) for k in range(1, 4)],
    treatments=[(1, "5 ml", D("2024-01-01"), "cough", 1, 1, 2)],
    medicines=[(1, "Iver")], medicine_packs=[(1, 10.0, 3, 5.0, 1, 1)],
    trades=[(1, "sale", D("2023-01-01"), 1, 50.0, "x.pdf", 1, 1)], trade_lines=[(1, 1, 5)],
)


def made_up_log(seed, n=130):
    rng = random.Random(seed)
    some = lambda last: rng.randrange(1, last + 3)
    record = lambda: dict(name=rng.choice(["Luna", "Sol", "R2"]), breed_id="3", born_on="2023-05-01", color="pinto", size_m="1.25", weight_kg="250",
                          origin_id=rng.choice("12"), photo_url="p.jpg", note=rng.choice(["", "new"]), tag=f"T{rng.randrange(1, 14)}")
    trade = lambda: dict(animal_ids=[some(8)], kind="single", traded_on="2024-01-01", counterparty_id="1", amount="100", document_url="d.pdf")
    kinds = {
        "animal_new": record, "animal_edit": lambda: dict(target_id=some(8), **record()),
        "animal_dead": lambda: dict(target_id=some(8)), "animal_delete": lambda: dict(target_id=some(8)),
        "weighing_new": lambda: dict(weighed_on=DAYS[0], animal_id=str(some(8)), size_m="2", weight_kg=str(rng.randrange(100, 900)), note=rng.choice(["", "w"])),
        "weighing_edit": lambda: dict(target_id=some(12), weighed_on=DAYS[1], animal_id=str(some(8)), weight_kg="777", note="e"),
        "treatment_new": lambda: dict(tag=f"T{rng.randrange(1, 14)}", dose="1 ml", diagnosis="x", disease_id="1", medicine_id="1", treated_on=DAYS[0]),
        "treatment_edit": lambda: dict(target_id=some(4), tag=f"T{rng.randrange(1, 14)}", dose="2 ml", diagnosis="y", disease_id="1", medicine_id="1", treated_on=DAYS[1]),
        "feed_lot_new": lambda: dict(name=rng.choice(["Heno", "Sal"]), quantity_kg="50", unit_price=str(rng.randrange(1, 9)), bought_on=DAYS[0]),
        "feed_lot_edit": lambda: dict(target_id=some(3), name=rng.choice(["Heno", "Sal"]), quantity_kg="50", unit_price=str(rng.randrange(1, 9)), bought_on=DAYS[0]),
        "feeding_new": lambda: dict(fed_on=rng.choice(DAYS), lot_id=str(some(3)), quantity_kg="60"),
        "feeding_void": lambda: dict(fed_on=rng.choice(DAYS), name=rng.choice(["Heno", "Sal"])),
        "medicine_new": lambda: dict(name=rng.choice(["Iver", "Peni"]), form_id="1", content=rng.choice(["10", "20"]), stock="2", price="7"),
        "medicine_edit": lambda: dict(target_id=some(2), name=rng.choice(["Iver", "Peni"]), form_id="2", content=rng.choice(["10", "20"]), stock="9", price="8"),
        "purchase_new": trade, "sale_new": trade, "purchase_void": lambda: dict(target_id=some(4)), "sale_void": lambda: dict(target_id=some(4)),
    }
    weights = [4 if "feeding" in k or "animal" in k else 2 for k in kinds]
    return [post(seq, form, **kinds[form]()) for seq, form in enumerate(rng.choices(list(kinds), weights, k=n), 1)]


def replay(posts):
    """The tables after the posts, taken one at a time, as {name: {key: values}}, the accepted seqs and the number of versions per animal."""
    herd = {a[0]: dict(tag=a[6], name=a[1], weight=a[3], note=a[8], status=a[9], origin=a[11], assigned=a[12]) for a in STORED["animals"]}
    owners = {a["tag"]: {k} for k, a in herd.items()}
    weighings = {w[0]: dict(animal=w[5], weight=w[3], note=w[4]) for w in STORED["weighings"]}
    treatments = {1: dict(animal=2, dose="5 ml")}
    lots = {x[0]: dict(name=x[1], price=x[2]) for x in STORED["feed_lots"]}
    shares = [(f[3].isoformat(), f[4], f[5], f[1]) for f in STORED["feedings"]]
    fed = {(DAYS[0], 1)}
    medicines, packs = {1: "Iver"}, {1: dict(medicine=1, content=10.0, stock=3, price=5.0)}
    trades, lines = {1: "sale"}, {1: (1, 5)}
    last = dict(animal=6, weighing=6, treatment=1, lot=2, medicine=1, trade=1, line=1)
    versions = {k: 0 for k in herd}
    accepted = set()

    def new(kind):
        last[kind] += 1
        return last[kind]

    for seq, _, form, _, target, f, animals in posts:
        kind, act = form.rsplit("_", 1)
        if form in ("animal_new", "animal_edit"):
            owner = target if act == "edit" else last["animal"] + 1
            if act == "edit" and target not in herd or f.name == "R2" or owners.get(f.tag, set()) - {owner}:
                continue
            owners.setdefault(f.tag, set()).add(owner)
            if act == "new":
                new("animal")
                herd[owner] = dict(note=None, status=1, assigned=True)
                weighings[new("weighing")] = dict(animal=owner, weight=250.0, note=f.note or None)
            a = herd[owner]
            a |= dict(tag=f.tag, name=f.name, weight=250.0, note=f.note or a["note"], origin=int(f.origin_id))
            a["assigned"] = a["assigned"] and f.origin_id != "2"
            versions[owner] = versions.get(owner, 0) + 1
        elif form == "animal_dead":
            if target not in herd:
                continue
            herd[target]["status"] = 3
            versions[target] += 1
        elif form == "animal_delete":
            if target not in herd or any(a == target for _, a in lines.values()):
                continue
            del herd[target]
            weighings = {k: w for k, w in weighings.items() if w["animal"] != target}
            treatments = {k: t for k, t in treatments.items() if t["animal"] != target}
            shares = [s for s in shares if s[2] != target]
        elif form == "weighing_new":
            a = int(f.animal_id)
            if a not in herd:
                continue
            weighings[new("weighing")] = dict(animal=a, weight=float(f.weight_kg), note=f.note or None)
            herd[a] |= dict(weight=float(f.weight_kg), note=f.note or herd[a]["note"])
            versions[a] += 1
        elif form == "weighing_edit":
            if target not in weighings:
                continue
            weighings[target] = dict(animal=int(f.animal_id), weight=777.0, note="e")
        elif kind == "treatment":
            found = [k for k, a in herd.items() if a["tag"] == f.tag]
            if not found or act == "edit" and target not in treatments:
                continue
            treatments[target if act == "edit" else new("treatment")] = dict(animal=min(found), dose=f.dose)
        elif kind == "feed_lot":
            if act == "edit" and target not in lots:
                continue
            lots[target if act == "edit" else new("lot")] = dict(name=f.name, price=float(f.unit_price))
        elif form == "feeding_new":
            lot, there = int(f.lot_id), [k for k, a in herd.items() if a["status"] == 1]
            if (f.fed_on, lot) in fed or lot not in lots or lot != max(k for k, x in lots.items() if x["name"] == lots[lot]["name"]) or not there:
                continue
            fed.add((f.fed_on, lot))
            shares += [(f.fed_on, lot, a, 60 / len(there)) for a in there]
        elif form == "feeding_void":
            gone = {(f.fed_on, k) for k, x in lots.items() if x["name"] == f.name}
            fed -= gone
            shares = [s for s in shares if s[:2] not in gone]
        elif form == "medicine_new":
            same = [k for k, p in packs.items() if medicines[p["medicine"]] == f.name and p["content"] == float(f.content)]
            if same:
                packs[min(same)]["stock"] += 2
            else:
                key = max(packs) + 1
                medicines[new("medicine")] = f.name
                packs[key] = dict(medicine=last["medicine"], content=float(f.content), stock=2, price=7.0)
        elif form == "medicine_edit":
            if target not in packs:
                continue
            packs[target] |= dict(content=float(f.content), stock=9, price=8.0)
            medicines[packs[target]["medicine"]] = f.name
        elif act == "new":
            trades[new("trade")] = kind
            lines[new("line")] = (last["trade"], animals[0])
            if animals[0] in herd:
                herd[animals[0]] |= dict(assigned=True) if kind == "purchase" else dict(status=2)
                versions[animals[0]] += 1
        else:
            if trades.get(target) != kind:
                continue
            del trades[target]
            for a in {a for t, a in lines.values() if t == target and a in herd}:
                herd[a] |= dict(assigned=False) if kind == "purchase" else dict(status=1)
                versions[a] += 1
            lines = {k: x for k, x in lines.items() if x[0] != target}
        accepted.add(seq)
    return dict(animals=herd, weighings=weighings, treatments=treatments, feed_lots=lots, medicine_packs=packs, medicines=medicines,
                trades=trades, trade_lines=lines, feedings=sorted((*s[:3], round(s[3], 3)) for s in shares)), accepted, versions


@pytest.mark.parametrize("seed", range(2))
def test_a_log_has_the_effect_of_its_posts_one_by_one(spark, seed):
    posts = made_up_log(seed)
    expected, accepted, versions = replay(posts)
    shuffled = random.Random(seed).sample(posts, len(posts)) + posts[:5]  # late and repeated deliveries
    applied = apply_log(ranch(spark, **STORED, form_posts=shuffled))
    verdicts = {r.seq: r.reject_reason for r in applied.verdicts.collect()}
    assert len(verdicts) == applied.verdicts.count() == len(posts)
    assert {seq for seq, reason in verdicts.items() if reason is None} == accepted
    rows = {name: applied.tables[name].collect() for name in expected}
    assert {r.animal_id: dict(tag=r.tag, name=r.name, weight=r.weight_kg, note=r.note, status=r.status_id, origin=r.origin_id, assigned=r.is_assigned)
            for r in rows["animals"]} == expected["animals"]
    assert {r.weighing_id: dict(animal=r.animal_id, weight=r.weight_kg, note=r.note) for r in rows["weighings"]} == expected["weighings"]
    assert {r.treatment_id: dict(animal=r.animal_id, dose=r.dose) for r in rows["treatments"]} == expected["treatments"]
    assert {r.lot_id: dict(name=r.name, price=r.unit_price) for r in rows["feed_lots"]} == expected["feed_lots"]
    assert {r.pack_id: dict(medicine=r.medicine_id, content=r.content, stock=r.stock, price=r.price) for r in rows["medicine_packs"]} == expected["medicine_packs"]
    assert {r.medicine_id: r.name for r in rows["medicines"]} == expected["medicines"]
    assert {r.trade_id: r.side for r in rows["trades"]} == expected["trades"]
    assert {r.line_id: (r.trade_id, r.animal_id) for r in rows["trade_lines"]} == expected["trade_lines"]
    assert sorted((r.fed_on.isoformat(), r.lot_id, r.animal_id, round(r.quantity_kg, 3)) for r in rows["feedings"]) == expected["feedings"]
    last = {}
    for r in applied.animal_versions.collect():
        last[r.animal_id] = max(last.get(r.animal_id, 0), r.version)
    assert last == versions
