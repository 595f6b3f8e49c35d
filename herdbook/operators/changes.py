"""Bulk table changes from submitted forms.

Each operator validates its forms, applies the accepted posts as one set-based
plan with the result of applying them one at a time in ``seq`` order, and
returns a :class:`Changes`: the rows it reports, the rejected posts with their
reason, the rows it appends and the tables it rewrites.  Operators are pure;
:func:`herdbook.plans.apply.write_changes` persists a ``Changes``.

"Last post wins" is a ``max`` over ``struct(seq, ...)`` per target, and
"keep the old value unless one was typed" takes that maximum only over posts
where the field is non-empty.  New keys continue after the largest stored key,
in seq order (see :func:`herdbook.functions.ordering.assign_keys`).
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.functions.joins import KEY_ROWS, broadcast_if_small
from herdbook.functions.ordering import assign_keys, assign_pair_keys
from herdbook.functions.text import is_empty, iso_day
from herdbook.operators import validation as V
from herdbook.operators.feed import current_feed_lots
from herdbook.runtime import checkpointed
from herdbook.schema import AVAILABLE, BOUGHT, DEAD, SCHEMAS, SOLD
from herdbook.sources.tables import Ranch, conform


@dataclass
class Changes:
    result: DataFrame
    rejects: DataFrame
    appended: dict[str, DataFrame] = dc_field(default_factory=dict)
    rewritten: dict[str, DataFrame] = dc_field(default_factory=dict)


def _rejects(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("reject_reason").isNotNull()).select("seq", "form", "reject_reason")


def _rejected(posts: DataFrame, reason: Column) -> DataFrame:
    return posts.select("seq", "form", reason.alias("reject_reason"))


def _with_new_keys(rows: DataFrame, order: list, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Number ``rows`` in ``order`` and key them after the largest stored ``table_key``."""
    return assign_keys(rows, order, key, table.agg(F.coalesce(F.max(table_key), F.lit(0))).scalar())


def _last(*cols: str) -> Column:
    """The values of the highest-seq row of a group, as a struct."""
    return F.max(F.struct("seq", *cols))


def _last_given(col: str) -> Column:
    """The highest-seq non-empty value of ``col`` in a group, NULL when none."""
    return F.max(F.when(~is_empty(col), F.struct("seq", F.col(col).alias("v"))))["v"]


def _replace_rows(table: DataFrame, key: str, changed: DataFrame) -> DataFrame:
    """``table`` with the rows whose ``key`` is in ``changed`` replaced by those rows."""
    name_cols = table.columns
    kept = table.join(changed.select(key), key, "left_anti")
    return kept.unionByName(changed.select(*name_cols))


def _cast_like(df: DataFrame, table: str) -> DataFrame:
    return conform(table, df)


def _d(c: str) -> Column:
    return F.col(c).cast("double").alias(c)


# ------------------------------------------------------------------ animals

def register_animals(t: Ranch) -> Changes:
    """Animals of valid registration forms, each with a first weighing on its birth date."""
    posts = checkpointed(V.animal_posts(t).filter(F.col("form") == "animal_new"))
    valid = posts.filter(F.col("reject_reason").isNull())
    keyed = _with_new_keys(valid, ["seq"], "animal_id", t.animals, "animal_id")
    keyed = _with_new_keys(keyed, ["seq"], "weighing_id", t.weighings, "weighing_id")
    note = F.when(is_empty("note"), F.lit(None).cast("string")).otherwise(F.col("note"))
    animals = keyed.select(
        "seq", "animal_id", "name", "born_on", "tag", "color", _d("size_m"), _d("weight_kg"), "breed_id",
        "origin_id", "photo_url", note.alias("note"), F.lit(AVAILABLE).cast("bigint").alias("status_id"),
        (F.col("origin_id") != BOUGHT).alias("is_assigned"), "weighing_id", F.col("staff_id"))
    weighings = animals.select("weighing_id", F.col("born_on").alias("weighed_on"), "size_m", "weight_kg", "note",
                               "animal_id", "staff_id")
    result = animals.drop("weighing_id", "staff_id")
    return Changes(result, _rejects(posts),
                   appended={"animals": _cast_like(result, "animals"),
                             "weighings": _cast_like(weighings, "weighings")})


def update_animals(t: Ranch) -> Changes:
    """Apply valid edits: last post wins; photo and note only when typed."""
    posts = checkpointed(V.animal_posts(t).filter(F.col("form") == "animal_edit"))
    valid = posts.filter(F.col("reject_reason").isNull()).withColumnRenamed("target_id", "animal_id")
    per = (valid.groupBy("animal_id")
           .agg(_last("name", "born_on", "tag", "color", "size_m", "weight_kg", "breed_id", "origin_id").alias("l"),
                _last_given("photo_url").alias("new_photo"), _last_given("note").alias("new_note")))
    old = t.animals.select("animal_id", F.col("photo_url").alias("old_photo"), F.col("note").alias("old_note"),
                           "status_id", F.col("is_assigned").alias("old_assigned"))
    result = per.join(old, "animal_id").select(
        "animal_id", "l.name", "l.born_on", "l.tag", "l.color", F.col("l.size_m").alias("size_m"),
        F.col("l.weight_kg").alias("weight_kg"), "l.breed_id", "l.origin_id",
        F.coalesce("new_photo", "old_photo").alias("photo_url"), F.coalesce("new_note", "old_note").alias("note"),
        "status_id", F.when(F.col("l.origin_id") == BOUGHT, F.lit(False)).otherwise(F.col("old_assigned"))
        .alias("is_assigned"))
    return Changes(result, _rejects(posts),
                   rewritten={"animals": _replace_rows(t.animals, "animal_id", _cast_like(result, "animals"))})


def mark_dead(t: Ranch) -> Changes:
    """Set the status of each animal named in a death form to dead."""
    posts = V.posts_of(t, "animal_dead")
    animals = t.animals.select(F.col("animal_id").alias("target_id"), F.col("status_id").alias("previous_status_id"))
    known = posts.join(animals, "target_id", "left")
    result = (known.filter(F.col("previous_status_id").isNotNull())
              .select(F.col("target_id").alias("animal_id"), "previous_status_id").distinct()
              .withColumn("status_id", F.lit(DEAD).cast("bigint")))
    rejects = _rejected(known.filter(F.col("previous_status_id").isNull()), F.lit("target"))
    dead = result.select("animal_id", F.lit(True).alias("_dead"))
    rewritten = (t.animals.join(dead, "animal_id", "left")
                 .withColumn("status_id", F.when(F.col("_dead"), F.lit(DEAD).cast("bigint"))
                             .otherwise(F.col("status_id")))
                 .select(*t.animals.columns))
    return Changes(result, rejects, rewritten={"animals": rewritten})


def delete_animals(t: Ranch) -> Changes:
    """Delete animals with their feedings, treatments and weighings, unless on a trade line."""
    posts = V.posts_of(t, "animal_delete")
    targets = checkpointed(posts.select(F.col("target_id").alias("animal_id")).distinct())
    named = broadcast_if_small(targets, KEY_ROWS)
    exists = t.animals.select("animal_id").join(named, "animal_id", "left_semi").withColumn("_exists", F.lit(True))
    traded = t.trade_lines.select("animal_id").join(named, "animal_id", "left_semi").distinct().withColumn("_traded", F.lit(True))
    judged = (targets.join(exists, "animal_id", "left").join(traded, "animal_id", "left")
              .withColumn("outcome", F.when(F.col("_exists").isNull(), "unknown")
                          .when(F.col("_traded").isNotNull(), "blocked").otherwise("deleted")))
    judged = checkpointed(judged.select("animal_id", "outcome"))
    # Few ids go to the large tables, not these to the ids.
    deleted = broadcast_if_small(judged.filter(F.col("outcome") == "deleted").select("animal_id"), KEY_ROWS)
    feed = (t.feedings.join(deleted, "animal_id", "left_semi").groupBy("animal_id")
            .agg(F.count_distinct("feeding_id").alias("feedings_removed")))
    treat = (t.treatments.join(deleted, "animal_id", "left_semi").groupBy("animal_id")
             .agg(F.count(F.lit(1)).alias("treatments_removed")))
    weigh = (t.weighings.join(deleted, "animal_id", "left_semi").groupBy("animal_id")
             .agg(F.count(F.lit(1)).alias("weighings_removed")))
    result = (judged.join(feed, "animal_id", "left").join(treat, "animal_id", "left")
              .join(weigh, "animal_id", "left")
              .select("animal_id", "outcome", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                                 ["feedings_removed", "treatments_removed", "weighings_removed"]]))
    # Null-safe: a post without a target is quarantined as unknown, too.
    outcomes = judged.select(F.col("animal_id").alias("_target"), "outcome")
    verdict = posts.join(outcomes, F.col("target_id").eqNullSafe(F.col("_target")), "left").drop("_target")
    rejects = _rejected(verdict.filter(F.col("outcome") != "deleted"), F.col("outcome"))
    rewritten = {name: t.table(name).join(deleted, "animal_id", "left_anti")
                 for name in ("animals", "feedings", "treatments", "weighings")}
    return Changes(result, rejects, rewritten=rewritten)


# ------------------------------------------------------------ counterparties

def _upsert(posts: DataFrame, table: DataFrame, key: str, cols: list[str], new_form: str) -> DataFrame:
    """Rows to insert (new key per valid new post) and overwrite (last valid post per target)."""
    valid = posts.filter(F.col("reject_reason").isNull())
    inserts = _with_new_keys(valid.filter(F.col("form") == new_form).select("seq", *cols), ["seq"], key, table, key)
    inserts = inserts.withColumn("is_new", F.lit(True))
    edits = (valid.filter(F.col("form") != new_form).groupBy(F.col("target_id").alias(key))
             .agg(_last(*cols).alias("l"))
             .select(F.col("l.seq").alias("seq"), key, *[F.col(f"l.{c}").alias(c) for c in cols])
             .withColumn("is_new", F.lit(False)))
    return inserts.unionByName(edits)


def upsert_counterparties(t: Ranch) -> Changes:
    posts = checkpointed(V.counterparty_posts(t))
    cols = ["name", "surname", "phone", "tax_id", "registry_code", "type_id"]
    rows = _upsert(posts, t.counterparties, "counterparty_id", cols, "counterparty_new")
    result = rows.select("seq", "counterparty_id", "is_new", *cols)
    table = _replace_rows(t.counterparties, "counterparty_id", _cast_like(result, "counterparties"))
    return Changes(result, _rejects(posts), rewritten={"counterparties": table})


# --------------------------------------------------------------------- staff

def register_staff(t: Ranch) -> Changes:
    """New staff with a derived username; a username taken before is refused."""
    judged = checkpointed(V.staff_posts(t))
    accepted = judged.filter(F.col("reject_reason").isNull()).select(
        "seq", V.field("name").alias("name"), V.field("surname").alias("surname"), "username")
    result = (_with_new_keys(accepted, ["seq"], "staff_id", t.staff, "staff_id")
              .select("seq", "staff_id", "name", "surname", "username", F.lit(False).alias("is_admin"),
                      F.lit(True).alias("is_active")))
    return Changes(result, _rejects(judged), appended={"staff": _cast_like(result, "staff")})


def toggle_staff(t: Ranch) -> Changes:
    """Flip each targeted staff member's active flag once per distinct post."""
    posts = V.posts_of(t, "staff_toggle")
    staff = t.staff.select(F.col("staff_id").alias("target_id"), "is_active")
    known = posts.join(staff, "target_id", "left")
    result = (known.filter(F.col("is_active").isNotNull())
              .groupBy(F.col("target_id").alias("staff_id"))
              .agg(F.count(F.lit(1)).alias("toggles"), F.first("is_active").alias("was_active"))
              .select("staff_id", "toggles",
                      F.when(F.col("toggles") % 2 == 1, ~F.col("was_active")).otherwise(F.col("was_active"))
                      .alias("is_active")))
    rejects = _rejected(known.filter(F.col("is_active").isNull()), F.lit("target"))
    changed = t.staff.drop("is_active").join(result.select("staff_id", "is_active"), "staff_id")
    return Changes(result, rejects, rewritten={"staff": _replace_rows(t.staff, "staff_id", changed)})


# -------------------------------------------------------------------- feed

def upsert_feed_lots(t: Ranch) -> Changes:
    posts = checkpointed(V.feed_lot_posts(t))
    cols = ["name", "quantity_kg", "unit_price", "bought_on"]
    rows = _upsert(posts, t.feed_lots, "lot_id", cols, "feed_lot_new")
    result = rows.select("seq", "lot_id", "is_new", *cols)
    table = _replace_rows(t.feed_lots, "lot_id", _cast_like(result, "feed_lots"))
    return Changes(result, _rejects(posts), rewritten={"feed_lots": table})


def allocate_feed(t: Ranch) -> Changes:
    """Spread each valid feeding post evenly over the animals available now.

    The priced events are few and checked in size before they are broadcast;
    the herd stays partitioned, so the fan-out happens where the herd lies.
    """
    posts = checkpointed(V.feeding_posts(t))
    herd = t.animals.filter(F.col("status_id") == AVAILABLE).select("animal_id")
    n = herd.agg(F.count(F.lit(1))).scalar()
    prices = broadcast_if_small(current_feed_lots(t).select("lot_id", F.col("unit_price").alias("price")))
    judged = (posts.withColumn("n", n).join(prices, "lot_id", "left")
              .withColumn("reject_reason", F.coalesce(
                  F.col("reject_reason"), F.when(F.col("n") == 0, F.lit("no_available_animals")))))
    events = judged.filter(F.col("reject_reason").isNull()).select("seq", "fed_on", "lot_id", "quantity_kg", "price",
                                                                     "n")
    largest = t.feedings.agg(F.coalesce(F.max("feeding_id"), F.lit(0))).scalar()
    keyed = assign_pair_keys(events, herd, "animal_id", "feeding_id", largest).select(
        "feeding_id", "seq", "animal_id", "fed_on", "lot_id", (F.col("quantity_kg") / F.col("n")).alias("quantity_kg"),
        (F.col("price") * F.col("quantity_kg") / F.col("n")).alias("cost"))
    return Changes(keyed.drop("feeding_id"), _rejects(judged),
                   appended={"feedings": _cast_like(keyed, "feedings")})


def voided_events(t: Ranch, voids: DataFrame) -> DataFrame:
    """The stored feeding events (fed_on, lot_id) that ``voids`` (seq, fed_on, name) name, each with the lowest seq.

    Starting from the events keeps out the many lots of a name that were not fed that day.
    """
    named = voids.groupBy("fed_on", "name").agg(F.min("seq").alias("seq"))
    return (t.feedings.select("fed_on", "lot_id").distinct().join(t.feed_lots.select("lot_id", "name"), "lot_id")
            .join(named, ["fed_on", "name"]).groupBy("fed_on", "lot_id").agg(F.min("seq").alias("seq")))


def void_feedings(t: Ranch) -> Changes:
    """Remove every share of a date and feed name, over all lots of that name."""
    posts = V.posts_of(t, "feeding_void")
    fed_on = iso_day(V.field("fed_on"))
    counting = fed_on.isNotNull() & ~is_empty(V.field("name"))
    judged = posts.withColumn("reject_reason", F.when(~counting, F.lit("invalid")))
    named = judged.filter(F.col("reject_reason").isNull()).select("seq", fed_on.alias("fed_on"), V.field("name").alias("name"))
    voids = broadcast_if_small(checkpointed(voided_events(t, named)), KEY_ROWS)
    removed = (t.feedings.join(voids, ["fed_on", "lot_id"]).dropDuplicates(["feeding_id"])
               .select("feeding_id", "seq", "fed_on", "lot_id", "animal_id", _d("quantity_kg"), _d("cost")))
    kept = t.feedings.join(voids, ["fed_on", "lot_id"], "left_anti")
    return Changes(removed, _rejects(judged), rewritten={"feedings": kept.select(*t.feedings.columns)})


# ---------------------------------------------------------------- medicines

def receive_medicines(t: Ranch) -> Changes:
    """Book receipts: restock a pack of the same name and content, else create medicine and pack.

    A known (name, content) adds its stock to the lowest pack id of that pair and
    keeps the stored price.  Receipts of a new pair in one batch are merged: the
    first by seq creates the medicine and pack, the later ones restock it.
    """
    posts = checkpointed(V.medicine_posts(t).filter(F.col("form") == "medicine_new"))
    valid = posts.filter(F.col("reject_reason").isNull())
    known = (t.medicine_packs.join(t.medicines, "medicine_id")
             .groupBy("name", F.col("content").cast("double").alias("content"))
             .agg(F.min(F.struct("pack_id", "medicine_id")).alias("p"))
             .select("name", "content", F.col("p.pack_id").alias("known_pack"),
                     F.col("p.medicine_id").alias("known_medicine")))
    matched = valid.join(known, ["name", "content"], "left")
    new_pairs = (matched.filter(F.col("known_pack").isNull())
                 .groupBy("name", "content").agg(F.min(F.struct("seq", "form_id", "price")).alias("f")))
    new_pairs = _with_new_keys(new_pairs, ["f.seq"], "new_medicine", t.medicines, "medicine_id")
    new_pairs = _with_new_keys(new_pairs, ["f.seq"], "new_pack", t.medicine_packs, "pack_id")
    routed = (matched.join(new_pairs.select("name", "content", "new_medicine", "new_pack", F.col("f.seq")
                                            .alias("creator")), ["name", "content"], "left")
              .withColumn("pack_id", F.coalesce("known_pack", "new_pack"))
              .withColumn("medicine_id", F.coalesce("known_medicine", "new_medicine"))
              .withColumn("outcome", F.when(F.col("creator") == F.col("seq"), "created").otherwise("restocked")))
    result = routed.select("seq", "outcome", "medicine_id", "pack_id", "name", "content",
                           F.col("stock").alias("stock_added"))
    added = routed.groupBy("pack_id").agg(F.sum("stock").alias("added"))
    created_packs = new_pairs.select(F.col("new_pack").alias("pack_id"), "content", F.lit(0).alias("stock"),
                                     F.col("f.price").alias("price"), F.col("f.form_id").alias("form_id"),
                                     F.col("new_medicine").alias("medicine_id"))
    packs = (t.medicine_packs.unionByName(_cast_like(created_packs, "medicine_packs"))
             .join(added, "pack_id", "left")
             .withColumn("stock", (F.col("stock") + F.coalesce("added", F.lit(0))).cast("int"))
             .select(*SCHEMAS["medicine_packs"].fieldNames()))
    medicines = t.medicines.unionByName(_cast_like(
        new_pairs.select(F.col("new_medicine").alias("medicine_id"), "name"), "medicines"))
    return Changes(result, _rejects(posts), rewritten={"medicine_packs": packs, "medicines": medicines})


def update_medicines(t: Ranch) -> Changes:
    """Overwrite packs from their last valid edit and rename the parent medicine."""
    posts = checkpointed(V.medicine_posts(t).filter(F.col("form") == "medicine_edit"))
    valid = (posts.filter(F.col("reject_reason").isNull())
             .join(t.medicine_packs.select(F.col("pack_id").alias("target_id"), "medicine_id"), "target_id"))
    per_pack = (valid.groupBy(F.col("target_id").alias("pack_id"), "medicine_id")
                .agg(_last("content", "stock", "price", "form_id").alias("l")))
    names = valid.groupBy("medicine_id").agg(_last("name").alias("n")).select(
        "medicine_id", F.col("n.name").alias("medicine_name"))
    result = per_pack.join(names, "medicine_id").select(
        "pack_id", "medicine_id", "medicine_name", F.col("l.content").alias("content"),
        F.col("l.stock").alias("stock"), F.col("l.price").alias("price"), F.col("l.form_id").alias("form_id"))
    packs = _replace_rows(t.medicine_packs, "pack_id", _cast_like(result, "medicine_packs"))
    renamed = _replace_rows(t.medicines, "medicine_id",
                            _cast_like(names.withColumnRenamed("medicine_name", "name"), "medicines"))
    return Changes(result, _rejects(posts), rewritten={"medicine_packs": packs, "medicines": renamed})


# ---------------------------------------------------------------- treatments

def upsert_treatments(t: Ranch) -> Changes:
    posts = checkpointed(V.treatment_posts(t))
    cols = ["animal_id", "dose", "treated_on", "diagnosis", "medicine_id", "disease_id"]
    rows = _upsert(posts, t.treatments, "treatment_id", cols, "treatment_new")
    result = rows.select("seq", "treatment_id", "is_new", *cols)
    table = _replace_rows(t.treatments, "treatment_id", _cast_like(result, "treatments"))
    return Changes(result, _rejects(posts), rewritten={"treatments": table})


# ---------------------------------------------------------------- weighings

def record_weighings(t: Ranch) -> Changes:
    """Append weighings; the last entered one sets the animal's size and weight."""
    # A new weighing names no stored one, so the posts are not looked up among these.
    posts = V.weighing_posts(t, find_target=False).filter(F.col("form") == "weighing_new").drop("fields", "animal_ids")
    exists = t.animals.select("animal_id", F.lit(True).alias("_exists"))
    judged = checkpointed(posts.join(exists, "animal_id", "left")
                          .withColumn("reject_reason", F.coalesce(
                              F.col("reject_reason"), F.when(F.col("_exists").isNull(), F.lit("unknown_animal")))))
    valid = judged.filter(F.col("reject_reason").isNull())
    note = F.when(is_empty("note"), F.lit(None).cast("string")).otherwise(F.col("note"))
    added = _with_new_keys(valid.select("seq", "weighed_on", "size_m", "weight_kg", note.alias("note"),
                                        "animal_id", "staff_id"), ["seq"], "weighing_id", t.weighings, "weighing_id")
    per = checkpointed(valid.groupBy("animal_id")
                       .agg(_last("size_m", "weight_kg").alias("l"), _last_given("note").alias("new_note"),
                            F.count(F.lit(1)).alias("weighings_added")))
    result = (per.join(t.animals.select("animal_id", F.col("note").alias("old_note")), "animal_id")
              .select("animal_id", F.col("l.size_m").alias("size_m"), F.col("l.weight_kg").alias("weight_kg"),
                      F.coalesce("new_note", "old_note").alias("note"), "weighings_added"))
    # One join sets the new values in place: each further one would sort the herd again in the same task.
    animals = t.animals.join(per.select("animal_id", "l", "new_note"), "animal_id", "left").withColumns({
        "size_m": F.coalesce("l.size_m", "size_m"), "weight_kg": F.coalesce("l.weight_kg", "weight_kg"),
        "note": F.coalesce("new_note", "note")})
    return Changes(result, _rejects(judged),
                   appended={"weighings": _cast_like(added, "weighings")},
                   rewritten={"animals": _cast_like(animals, "animals")})


def update_weighings(t: Ranch) -> Changes:
    """Overwrite date, animal, weight, note and staff of edited weighings; size stays."""
    posts = checkpointed(V.weighing_posts(t).filter(F.col("form") == "weighing_edit"))
    valid = posts.filter(F.col("reject_reason").isNull())
    per = (valid.groupBy(F.col("target_id").alias("weighing_id"))
           .agg(_last("weighed_on", "animal_id", "weight_kg", "note", "staff_id").alias("l")))
    result = (per.join(t.weighings.select("weighing_id", "size_m"), "weighing_id")
              .select("weighing_id", F.col("l.weighed_on").alias("weighed_on"), F.col("l.animal_id").alias("animal_id"),
                      _d("size_m"), F.col("l.weight_kg").alias("weight_kg"), F.col("l.note").alias("note"),
                      F.col("l.staff_id").alias("staff_id")))
    table = _replace_rows(t.weighings, "weighing_id", _cast_like(result, "weighings"))
    return Changes(result, _rejects(posts), rewritten={"weighings": table})


# -------------------------------------------------------------------- trades

def _record_trades(t: Ranch, form: str, side: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    posts = checkpointed(V.trade_posts(t, (form,)))
    valid = posts.filter(F.col("reject_reason").isNull())
    headers = _with_new_keys(valid, ["seq"], "trade_id", t.trades, "trade_id").select(
        "seq", "trade_id", F.lit(side).alias("side"), "traded_on", F.size("animal_ids").cast("int").alias("head_count"),
        "amount", "document_url", "staff_id", "counterparty_id", "animal_ids")
    lines = headers.select("seq", "trade_id", F.posexplode("animal_ids").alias("pos", "animal_id"))
    lines = _with_new_keys(lines, ["seq", "pos"], "line_id", t.trade_lines, "line_id").select(
        "line_id", "trade_id", "animal_id")
    return posts, headers, lines, lines.select("animal_id").distinct()


def record_purchases(t: Ranch) -> Changes:
    posts, headers, lines, animals = _record_trades(t, "purchase_new", "purchase")
    touched = animals.withColumn("_hit", F.lit(True))
    table = (t.animals.join(touched, "animal_id", "left")
             .withColumn("is_assigned", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_assigned")))
             .select(*t.animals.columns))
    return Changes(headers, _rejects(posts),
                   appended={"trades": _cast_like(headers, "trades"), "trade_lines": lines},
                   rewritten={"animals": table})


def record_sales(t: Ranch) -> Changes:
    posts, headers, lines, animals = _record_trades(t, "sale_new", "sale")
    touched = animals.withColumn("_hit", F.lit(True))
    table = (t.animals.join(touched, "animal_id", "left")
             .withColumn("status_id", F.when(F.col("_hit"), F.lit(SOLD).cast("bigint")).otherwise(F.col("status_id")))
             .select(*t.animals.columns))
    return Changes(headers, _rejects(posts),
                   appended={"trades": _cast_like(headers, "trades"), "trade_lines": lines},
                   rewritten={"animals": table})


def _void_trades(t: Ranch, form: str, side: str, animal_col: str, value: Column) -> Changes:
    posts = V.posts_of(t, form)
    trades = t.trades.filter(F.col("side") == side).select(F.col("trade_id").alias("target_id"),
                                                           F.lit(True).alias("_found"))
    judged = posts.join(trades, "target_id", "left")
    voided = judged.filter(F.col("_found").isNotNull()).select(F.col("target_id").alias("trade_id")).distinct()
    lines = t.trade_lines.join(voided, "trade_id", "left_semi")
    result = lines.select("line_id", "trade_id", "animal_id", value.alias(animal_col))
    touched = lines.select("animal_id").distinct().withColumn("_hit", F.lit(True))
    animals = (t.animals.join(touched, "animal_id", "left")
               .withColumn(animal_col, F.when(F.col("_hit"), value).otherwise(F.col(animal_col)))
               .select(*t.animals.columns))
    return Changes(result, _rejected(judged.filter(F.col("_found").isNull()), F.lit("target")),
                   rewritten={"trades": t.trades.join(voided, "trade_id", "left_anti"),
                              "trade_lines": t.trade_lines.join(voided, "trade_id", "left_anti"),
                              "animals": animals})


def void_purchases(t: Ranch) -> Changes:
    return _void_trades(t, "purchase_void", "purchase", "is_assigned", F.lit(False))


def void_sales(t: Ranch) -> Changes:
    return _void_trades(t, "sale_void", "sale", "status_id", F.lit(AVAILABLE).cast("bigint"))
