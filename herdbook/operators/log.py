"""The effect of a whole log of posts, each judged and applied in seq order.

The log is not replayed post by post.  Every row that posts add, change or remove
has a history of versions, each in force between the seqs of two posts, and a
post is judged by the versions in force at its own seq.  Where the verdicts of
posts depend on each other, all are judged again until none changes: each round
settles at least the next post of every chain, so few rounds are needed.

A tag or registry code stays taken once a record has had it, and a feeding event
stays known after its animals are deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdbook.functions.joins import KEY_ROWS, broadcast_if_small
from herdbook.functions.ordering import assign_keys, assign_pair_keys
from herdbook.functions.text import is_empty, iso_day
from herdbook.operators import validation as V
from herdbook.runtime import checkpointed
from herdbook.schema import AVAILABLE, BOUGHT, DEAD, PRIMARY_KEYS, SCHEMAS, SOLD
from herdbook.sources.tables import Ranch, conform

STORED = -1  # the seq of what was there before the log
Judge = Callable[[Ranch], DataFrame]


@dataclass
class AppliedLog:
    """The tables after the log, one verdict per post, and all versions of the animals' records."""

    tables: dict[str, DataFrame]
    verdicts: DataFrame
    animal_versions: DataFrame


def in_force(since: str, until: str, seq: str = "seq") -> Column:
    """Whether what one post brought and another one ended was there for the post ``seq``."""
    return (F.col(since) < F.col(seq)) & (F.col(until).isNull() | (F.col(seq) < F.col(until)))


def _valid(posts: DataFrame, *forms: str) -> DataFrame:
    return posts.filter(F.col("form").isin(*forms) & F.col("reject_reason").isNull())


def _largest_key(t: Ranch, name: str) -> Column:
    return t.table(name).agg(F.coalesce(F.max(PRIMARY_KEYS[name]), F.lit(0))).scalar()


def _next_keys(t: Ranch, name: str, rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with keys for table ``name`` after its largest one, in ``order``."""
    return assign_keys(rows, list(order or ["seq"]), PRIMARY_KEYS[name], _largest_key(t, name))


def _with_next(rows: DataFrame, key: str) -> DataFrame:
    """Versions (key, seq, ...) with ``next``, the seq of the version that follows."""
    return rows.withColumn("next", F.lead("seq").over(Window.partitionBy(key).orderBy("seq")))


def _settled(t: Ranch, name: str, unique: str, judge: Judge, new_form: str,
             with_ends: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """Verdicts of the posts that add and edit rows of ``name``, and since and until when each row is there.

    An edit may be about a row that the log itself adds, whose key depends on
    which earlier posts were accepted.
    """
    key = PRIMARY_KEYS[name]
    life = f"{key} long, {unique} string, since long, until long"
    stored = t.table(name).select(key, unique, F.lit(STORED).cast("long").alias("since"), F.lit(None).cast("long").alias("until"))
    largest = stored.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    added = t.spark.createDataFrame([], life)
    while True:
        rows = checkpointed(with_ends(stored.unionByName(added)))
        posts = checkpointed(judge(t.with_tables(**{name: rows})))
        fresh = checkpointed(assign_keys(_valid(posts, new_form).select("seq"), ["seq"], key, largest)
                             .select(key, F.lit(None).cast("string").alias(unique), F.col("seq").alias("since"), F.lit(None).cast("long").alias("until")))
        if fresh.exceptAll(added).isEmpty() and added.exceptAll(fresh).isEmpty():
            return posts, rows
        if posts.filter((F.col("form") != new_form) & (F.col("target_id") > largest)).isEmpty():
            # No post is about a row that the log adds: the verdicts stand.
            return posts, checkpointed(with_ends(stored.unionByName(fresh)))
        added = fresh


def _added(posts: DataFrame, rows: DataFrame, new_form: str, key: str) -> DataFrame:
    """Valid new posts with the key of the row that each adds."""
    return _valid(posts, new_form).join(rows.filter(F.col("since") >= 0).select(key, F.col("since").alias("seq")), "seq")


def _overwritten(t: Ranch, name: str, posts: DataFrame, rows: DataFrame, new_form: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Versions of the rows of ``name`` where each valid post sets all ``columns``; also the table after the log."""
    key = PRIMARY_KEYS[name]
    edits = posts.filter((F.col("form") != new_form) & F.col("reject_reason").isNull()).withColumnRenamed("target_id", key)
    stored = t.table(name).select(key, F.lit(STORED).cast("long").alias("seq"), *columns)
    versions = _with_next(reduce(DataFrame.unionByName, [stored] + [x.select(key, "seq", *columns) for x in (
        _added(posts, rows, new_form, key), edits)]), key)
    return versions, conform(name, versions.filter("next IS NULL"))


# ------------------------------------------------------------------- trades

def _trades(t: Ranch) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Trades and their lines with since and until, and the verdicts on new trades and on voids."""
    posts = checkpointed(V.trade_posts(t))
    new = _next_keys(t, "trades", _valid(posts, "purchase_new", "sale_new")).select(
        "seq", "trade_id", F.when(F.col("form") == "sale_new", "sale").otherwise("purchase").alias("side"), "traded_on",
        F.size("animal_ids").alias("head_count"), "amount", "document_url", "staff_id", "counterparty_id", "animal_ids")
    new_lines = _next_keys(t, "trade_lines", new.select("seq", "trade_id", F.posexplode("animal_ids").alias("pos", "animal_id")), "seq", "pos")
    since = F.lit(STORED).cast("long").alias("since")
    trades = (t.trades.select(*SCHEMAS["trades"].fieldNames(), since)
              .unionByName(new.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["trades"].fields], F.col("seq").alias("since"))))
    voids = V.posts_of(t, "purchase_void", "sale_void")
    side = F.when(F.col("form") == "sale_void", "sale").otherwise("purchase")
    found = (voids.withColumn("side", side).join(trades.select(F.col("trade_id").alias("target_id"), "side", "since"), ["target_id", "side"])
             .filter("since < seq").groupBy(F.col("target_id").alias("trade_id")).agg(F.min("seq").alias("until")))
    found = checkpointed(found)
    judged = (voids.join(found.select(F.col("until").alias("seq"), F.lit(True).alias("_first")), "seq", "left")
              .select("seq", "form", "posted_at", "target_id", F.when(F.col("_first").isNull(), "target").alias("reject_reason")))
    lines = (t.trade_lines.select("line_id", "trade_id", "animal_id", since)
             .unionByName(new_lines.select("line_id", "trade_id", "animal_id", F.col("seq").alias("since"))))
    ended = lambda rows: rows.join(found, "trade_id", "left")
    return ended(trades), checkpointed(ended(lines)), posts, checkpointed(judged)


# ------------------------------------------------------------------ animals

_RECORD = [f for f in SCHEMAS["animals"].fields if f.name != "animal_id"]


def _setting(posts: DataFrame, **values: Column | str) -> DataFrame:
    """What ``posts`` (animal_id, seq, posted_at) set on an animal's record; NULL leaves a column as it was."""
    column = lambda name: F.col(values[name]) if isinstance(values.get(name), str) else values.get(name, F.lit(None))
    return posts.select("animal_id", "seq", "posted_at", *[column(f.name).cast("double" if f.name in ("weight_kg", "size_m") else f.dataType)
                                                         .alias(f.name) for f in _RECORD])


def _typed(name: str) -> Column:
    return F.when(~is_empty(name), F.col(name))


def _animal_versions(t: Ranch, lives: DataFrame, posts: DataFrame, deaths: DataFrame, weighings: DataFrame, lines: DataFrame,
                     trades: DataFrame, voids: DataFrame) -> DataFrame:
    """Every version of every animal's record: its columns, version, seq, posted_at, next and ended_at."""
    same = {name: name for name in ("name", "born_on", "tag", "color", "size_m", "weight_kg", "breed_id", "origin_id")}
    bought = F.col("origin_id") == BOUGHT
    new = _setting(_added(posts, lives, "animal_new", "animal_id"), **same, photo_url="photo_url", note=_typed("note"),
                   status_id=F.lit(AVAILABLE), is_assigned=~bought)
    of_line = lambda posts, at: (posts.join(lines.select("trade_id", "animal_id", "since", "until"), at)
                                 .dropDuplicates(["seq", "animal_id"]))
    # New trades have their lines since their own seq, voided ones until the void's.
    traded = of_line(_valid(trades, "purchase_new", "sale_new").select("seq", "form", "posted_at"), F.col("seq") == F.col("since"))
    voided = of_line(_valid(voids, "purchase_void", "sale_void").select("seq", "form", "posted_at"), F.col("seq") == F.col("until"))
    of = lambda rows, form: rows.filter(F.col("form") == form)
    changes = reduce(DataFrame.unionByName, [
        _setting(_valid(posts, "animal_edit").withColumnRenamed("target_id", "animal_id"), **same, photo_url=_typed("photo_url"),
                 note=_typed("note"), is_assigned=F.when(bought, False)),
        _setting(_valid(deaths, "animal_dead").withColumnRenamed("target_id", "animal_id"), status_id=F.lit(DEAD)),
        _setting(_valid(weighings, "weighing_new"), size_m="size_m", weight_kg="weight_kg", note=_typed("note")),
        _setting(of(traded, "purchase_new"), is_assigned=F.lit(True)), _setting(of(traded, "sale_new"), status_id=F.lit(SOLD)),
        _setting(of(voided, "purchase_void"), is_assigned=F.lit(False)), _setting(of(voided, "sale_void"), status_id=F.lit(AVAILABLE)),
    ])
    life = lives.select("animal_id", "since", "until", "ended_at")
    changes = checkpointed(changes.join(life, "animal_id").filter(in_force("since", "until")).drop("since", "until", "ended_at").unionByName(new))
    stored = _setting(t.animals.withColumns({"seq": F.lit(STORED).cast("long"), "posted_at": F.lit(None).cast("timestamp")}),
                      **{f.name: f.name for f in _RECORD})
    touched = changes.select("animal_id").distinct()
    in_order = Window.partitionBy("animal_id").orderBy("seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.when(F.min("seq").over(in_order) < 0, 1).otherwise(0)  # animals that the log adds start at version 1
    changed = (stored.join(touched, "animal_id", "left_semi").unionByName(changes)
               .select("animal_id", "seq", "posted_at", *[F.last(f.name, ignorenulls=True).over(so_far).alias(f.name) for f in _RECORD],
                       (F.row_number().over(in_order) - first).cast("int").alias("version"),
                       F.lead("seq").over(in_order).alias("next"), F.lead("posted_at").over(in_order).alias("ended_at")))
    alone = stored.join(touched, "animal_id", "left_anti").withColumns(
        {"version": F.lit(0), "next": F.lit(None).cast("long"), "ended_at": F.lit(None).cast("timestamp")})
    last = life.select("animal_id", "until", F.col("ended_at").alias("deleted_at")).filter("until IS NOT NULL")
    return (changed.unionByName(alone).join(last, "animal_id", "left")
            .withColumns({"next": F.coalesce("next", "until"), "ended_at": F.coalesce("ended_at", "deleted_at")}).drop("until", "deleted_at"))


def _with_animals(t: Ranch, name: str, added: DataFrame, edits: DataFrame, deleted: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Table ``name`` after rows were added, edited and removed with their animals, and the seqs of edits that came too late.

    ``added`` and ``edits`` hold key, seq and the table's columns; an edit leaves
    the columns in ``keep`` as they are.  ``deleted`` holds animal_id and until.
    """
    key, columns = PRIMARY_KEYS[name], [c for c in SCHEMAS[name].fieldNames() if c != PRIMARY_KEYS[name]]
    cast = lambda rows: rows.select("seq", *[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
    base = cast(t.table(name).withColumn("seq", F.lit(STORED).cast("long"))).unionByName(cast(added))
    known = base.join(edits.select(key, F.col("seq").alias("_edit")), key).filter("seq < _edit")
    edits = edits.join(known.select(F.col("_edit").alias("seq")).distinct(), "seq", "left_semi")
    touched = edits.select(key).distinct()
    so_far = Window.partitionBy(key).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = (_with_next(base.join(touched, key, "left_semi").unionByName(cast(edits)), key)
                .withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in keep}))
    versions = checkpointed(versions)
    gone = (versions.join(deleted, "animal_id").filter(in_force("seq", "next", "until"))
            .groupBy(key).agg(F.min("until").alias("gone")))
    left = versions.filter("next IS NULL").join(gone, key, "left_anti").select(key, *columns)
    others = base.join(touched, key, "left_anti").join(deleted, "animal_id", "left_anti").select(key, *columns)
    done = versions.join(gone, key, "left").filter((F.col("seq") >= 0) & (F.col("gone").isNull() | (F.col("seq") < F.col("gone"))))
    return others.unionByName(left), done.select("seq")


def _late(edits: DataFrame, done: DataFrame) -> DataFrame:
    """Verdicts of edits: those not ``done`` had no row to change."""
    return (edits.join(done.withColumn("_done", F.lit(True)), "seq", "left")
            .select("seq", "form", F.coalesce("reject_reason", F.when(F.col("_done").isNull(), F.lit("target"))).alias("reject_reason")))


# -------------------------------------------------------------------- feed

def voids_of(events: DataFrame, lots: DataFrame, voids: DataFrame) -> DataFrame:
    """The seqs of the ``voids`` (seq, fed_on, name) that empty each of ``events`` (fed_on, lot_id).

    ``lots`` (lot_id, name, since, until) tells what name a lot had at a void's
    seq.  Lots of that name without an event on the day take no part.
    """
    named = voids.groupBy("fed_on", "name").agg(F.collect_set("seq").alias("voids"))
    in_time = lambda seq: (F.col("since") < seq) & (F.col("until").isNull() | (seq < F.col("until")))
    return (events.join(lots.select("lot_id", "name", "since", "until"), "lot_id").join(named, ["fed_on", "name"])
            .select("fed_on", "lot_id", F.filter("voids", in_time).alias("voids")).filter(F.size("voids") > 0))


def _feedings(t: Ranch, lots: DataFrame, animals: DataFrame, deleted: DataFrame, collapse: bool) -> tuple[DataFrame, DataFrame]:
    """The feedings after the log, and the verdicts on feeding posts.

    A feeding is spread over the animals available at its seq: the join of the
    few events with the spans in which animals were available is the result's
    own size, and happens where the herd lies.  With ``collapse`` repeated stored
    rows are kept once; the new ones never repeat.
    """
    posts = checkpointed(V.feeding_rules(V.posts_of(t, "feeding_new")))
    lot = lots.select("lot_id", "name", F.col("unit_price").cast("double").alias("price"), F.col("seq").alias("since"), F.col("next").alias("until"))
    named = posts.join(lot, "lot_id").filter(in_force("since", "until")).select("seq", "lot_id", "name", "price")
    newer = lot.select("name", F.col("lot_id").alias("_other"), "since", "until")
    replaced = named.join(newer, "name").filter(in_force("since", "until") & (F.col("_other") > F.col("lot_id"))).select("seq").distinct()
    current = named.join(replaced, "seq", "left_anti").select("seq", "price")
    judged = checkpointed(posts.join(current, "seq", "left").withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(F.col("price").isNull(), F.lit("not_current")))))

    spans = animals.filter(F.col("status_id") == AVAILABLE).select("animal_id", F.col("seq").alias("since"), F.col("next").alias("until"))
    fed = lambda events: spans.join(broadcast_if_small(events), in_force("since", "until"))
    heads = checkpointed(fed(_valid(judged, "feeding_new").select("seq")).groupBy("seq").agg(F.count(F.lit(1)).alias("n")))
    judged = judged.join(heads, "seq", "left").withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(F.col("n").isNull(), F.lit("no_available_animals"))))

    voids = V.posts_of(t, "feeding_void").select("seq", "form", iso_day(V.field("fed_on")).alias("fed_on"), V.field("name").alias("name"))
    voids = voids.withColumn("reject_reason", F.when(F.col("fed_on").isNull() | is_empty("name"), F.lit("invalid")))
    emptied = lambda events: voids_of(events, lot, _valid(voids, "feeding_void"))
    keys = judged.filter("fed_on IS NOT NULL AND lot_id IS NOT NULL").select("fed_on", "lot_id").distinct()
    fed_before = checkpointed(t.feedings.select("fed_on", "lot_id").distinct())
    stored = fed_before.join(keys, ["fed_on", "lot_id"], "left_semi")
    event = lambda rows, seq, there: rows.select("fed_on", "lot_id", seq.alias("seq"), there.alias("there"))
    history = (event(stored, F.lit(STORED).cast("long"), F.lit(True))
               .union(event(emptied(keys).withColumn("seq", F.explode("voids")), F.col("seq"), F.lit(False)))
               .union(event(judged.filter("fed_on IS NOT NULL AND lot_id IS NOT NULL"), F.col("seq"), F.when(F.col("reject_reason").isNull(), True))))
    before = Window.partitionBy("fed_on", "lot_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    repeated = history.withColumn("_fed", F.last("there", ignorenulls=True).over(before)).filter("_fed").select("seq", F.lit("duplicate").alias("_repeated"))
    judged = checkpointed(judged.join(repeated, "seq", "left").withColumn("reject_reason", F.coalesce("_repeated", "reject_reason")))

    last_void = emptied(fed_before.union(keys).distinct()).groupBy("fed_on", "lot_id").agg(F.max(F.array_max("voids")).alias("void"))
    last_void = broadcast_if_small(checkpointed(last_void), KEY_ROWS)
    events = (_valid(judged, "feeding_new").join(last_void, ["fed_on", "lot_id"], "left").filter("void IS NULL OR void < seq")
              .select("seq", "fed_on", "lot_id", "quantity_kg", "price", "n"))
    gone = broadcast_if_small(deleted.select("animal_id"), KEY_ROWS)
    left = spans.join(gone, "animal_id", "left_anti")
    shares = assign_pair_keys(events, left, "animal_id", "feeding_id", _largest_key(t, "feedings"), in_force("since", "until")).select(
        "feeding_id", "animal_id", "fed_on", "lot_id", (F.col("quantity_kg") / F.col("n")).alias("quantity_kg"),
        (F.col("price") * F.col("quantity_kg") / F.col("n")).alias("cost"))
    kept = t.feedings.join(last_void, ["fed_on", "lot_id"], "left_anti").join(gone, "animal_id", "left_anti").select(*SCHEMAS["feedings"].fieldNames())
    table = (kept.distinct() if collapse else kept).unionByName(conform("feedings", shares))
    return table, judged.select("seq", "form", "reject_reason").union(voids.select("seq", "form", "reject_reason"))


# ---------------------------------------------------------------- medicines

def _medicines(t: Ranch) -> tuple[dict[str, DataFrame], DataFrame]:
    """Medicines and packs after receipts and edits, and the verdicts on these.

    A receipt restocks the pack that has its name and content at its seq, or
    creates one; which ones create depends on earlier edits and receipts.
    """
    last = {name: t.table(name).agg(F.coalesce(F.max(PRIMARY_KEYS[name]), F.lit(0))).scalar() for name in ("medicines", "medicine_packs")}
    at_first = F.lit(STORED).cast("long")
    packs = t.medicine_packs.select("pack_id", "medicine_id", F.col("content").cast("double").alias("content"), "stock",
                                    F.col("price").cast("double").alias("price"), "form_id", at_first.alias("seq"))
    created = t.spark.createDataFrame([], "seq long, pack_id long, medicine_id long")
    values = ["content", "stock", "price", "form_id"]
    while True:
        owners = packs.select("pack_id", "medicine_id", F.col("seq").alias("since")).unionByName(
            created.select("pack_id", "medicine_id", F.col("seq").alias("since")))
        posts = checkpointed(V.medicine_posts(t.with_tables(medicine_packs=owners.withColumn("until", F.lit(None).cast("long")))))
        edits = _valid(posts, "medicine_edit").withColumnRenamed("target_id", "pack_id").join(owners.drop("since"), "pack_id")
        receipts = _valid(posts, "medicine_new")
        new = receipts.join(created, "seq")
        pack_versions = checkpointed(_with_next(reduce(DataFrame.unionByName, [
            packs, *[x.select("pack_id", "medicine_id", *values, "seq") for x in (new, edits)]]), "pack_id"))
        names = checkpointed(_with_next(reduce(DataFrame.unionByName, [
            t.medicines.select("medicine_id", "name", at_first.alias("seq")), *[x.select("medicine_id", "name", "seq") for x in (new, edits)]]), "medicine_id"))
        called = names.select("medicine_id", "name", F.col("seq").alias("named"), F.col("next").alias("renamed"))
        held = pack_versions.select("pack_id", "medicine_id", "content", F.col("seq").alias("since"), F.col("next").alias("until"))
        known = checkpointed(receipts.select("seq", "name", "content", "stock").join(called, "name").filter(in_force("named", "renamed"))
                             .join(held, ["medicine_id", "content"]).filter(in_force("since", "until"))
                             .groupBy("seq", "stock").agg(F.min("pack_id").alias("pack_id")))
        unknown = receipts.join(known, "seq", "left_anti")
        if created.isEmpty():  # receipts of the same new medicine restock what the first one creates
            unknown = unknown.groupBy("name", "content").agg(F.min("seq").alias("seq"))
        unknown = assign_keys(unknown.select("seq"), ["seq"], "pack_id", last["medicine_packs"])
        fresh = checkpointed(unknown.withColumn("medicine_id", F.col("pack_id") - last["medicine_packs"] + last["medicines"]).select(*created.columns))
        if fresh.exceptAll(created).isEmpty() and created.exceptAll(fresh).isEmpty():
            break
        created = fresh
    latest = pack_versions.filter("next IS NULL")
    more = (known.withColumnRenamed("seq", "at").withColumnRenamed("stock", "more").join(latest.select("pack_id", "seq"), "pack_id")
            .filter("at > seq").groupBy("pack_id").agg(F.sum("more").alias("more")))
    stocked = latest.join(more, "pack_id", "left").withColumn("stock", F.col("stock") + F.coalesce("more", F.lit(0)))
    return ({"medicine_packs": conform("medicine_packs", stocked), "medicines": conform("medicines", names.filter("next IS NULL"))},
            posts.select("seq", "form", "reject_reason"))


# -------------------------------------------------------------------- staff

def _staff(t: Ranch) -> tuple[DataFrame, DataFrame]:
    """Staff after registrations and toggles, and the verdicts on these."""
    judged = checkpointed(V.staff_posts(t))
    new = _next_keys(t, "staff", judged.filter("reject_reason IS NULL").select(
        "seq", V.field("name").alias("name"), V.field("surname").alias("surname"), "username", F.lit(False).alias("is_admin"), F.lit(True).alias("is_active")))
    people = t.staff.withColumn("seq", F.lit(STORED).cast("long")).unionByName(new.select("seq", *t.staff.columns))
    toggles = V.posts_of(t, "staff_toggle").select("seq", "form", "target_id")
    found = toggles.join(people.select(F.col("staff_id").alias("target_id"), F.col("seq").alias("since")), "target_id", "left")
    found = checkpointed(found.withColumn("reject_reason", F.when(~F.coalesce(F.col("since") < F.col("seq"), F.lit(False)), F.lit("target"))))
    odd = (found.filter("reject_reason IS NULL").groupBy(F.col("target_id").alias("staff_id")).agg((F.count(F.lit(1)) % 2 == 1).alias("_flip")))
    table = people.join(odd, "staff_id", "left").withColumn("is_active", F.col("is_active") != F.coalesce("_flip", F.lit(False)))
    return conform("staff", table), judged.select("seq", "form", "reject_reason").union(found.select("seq", "form", "reject_reason"))


# ---------------------------------------------------------------- the whole log

def _animals(t: Ranch, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Verdicts on new and edited animals, when each animal is there, and the verdicts on deletions."""
    deletes = V.posts_of(t, "animal_delete").select("seq", "form", "posted_at", F.col("target_id").alias("animal_id"))
    blocked = deletes.join(lines.select("animal_id", "since", "until"), "animal_id").filter(in_force("since", "until")).select("seq").distinct()
    free = checkpointed(deletes.join(blocked, "seq", "left_anti"))

    def with_ends(rows: DataFrame) -> DataFrame:
        ends = (rows.select("animal_id", "since").join(free, "animal_id").filter("since < seq")
                .groupBy("animal_id").agg(F.min(F.struct("seq", "posted_at")).alias("end")))
        return rows.drop("until").join(ends, "animal_id", "left").select("animal_id", "tag", "since", F.col("end.seq").alias("until"),
                                                                         F.col("end.posted_at").alias("ended_at"))

    posts, lives = _settled(t, "animals", "tag", V.animal_posts, "animal_new", with_ends)
    there = deletes.join(lives.select("animal_id", "since", "until"), "animal_id", "left")
    outcome = F.when(F.col("until") == F.col("seq"), None).when(in_force("since", "until"), "blocked").otherwise("unknown")
    return posts, lives, there.select("seq", "form", outcome.alias("reject_reason"))


@dataclass
class _Herd:
    """What the log does to animals and trades, with the verdicts on all posts that touch these."""

    trades: DataFrame
    lines: DataFrame
    posts: DataFrame
    lives: DataFrame
    weighed: DataFrame
    new_weighings: DataFrame
    versions: DataFrame
    verdicts: list[DataFrame]


def _herd(t: Ranch) -> _Herd:
    trades, lines, new_trades, voids = _trades(t)
    posts, lives, deletes = _animals(t, lines)
    life = lives.select("animal_id", "since", "until")
    exists = lambda rows, reason: (rows.join(life, "animal_id", "left").withColumn("reject_reason", F.coalesce(
        "reject_reason", F.when(~F.coalesce(in_force("since", "until"), F.lit(False)), F.lit(reason)))).drop("since", "until"))
    deaths = exists(V.posts_of(t, "animal_dead").withColumns({"animal_id": F.col("target_id"), "reject_reason": F.lit(None).cast("string")}), "target")
    deaths = checkpointed(deaths.drop("animal_id"))
    weighed = checkpointed(V.weighing_posts(t, find_target=False))
    new_weighings = checkpointed(exists(weighed.filter("form = 'weighing_new'"), "unknown_animal"))
    versions = checkpointed(_animal_versions(t, lives, posts, deaths, new_weighings, lines, new_trades, voids))
    return _Herd(trades, lines, posts, lives, weighed, new_weighings, versions, [new_trades, voids, posts, deletes, deaths, new_weighings])


def _distinct_log(t: Ranch) -> Ranch:
    return t.with_tables(form_posts=checkpointed(V.all_posts(t)), distinct=True)


def animal_record_history(t: Ranch) -> DataFrame:
    """Every version of every animal's record, with the time from which and until which it was in force.

    Version 0 is the stored record; each accepted post that sets anything on a
    record adds one.  The open versions are the herd after the log.
    """
    return _herd(_distinct_log(t)).versions.select(
        "animal_id", "version", F.when(F.col("seq") >= 0, F.col("seq")).alias("seq"), F.col("posted_at").alias("valid_from"),
        F.col("ended_at").alias("valid_to"), "tag", "name", "weight_kg", "size_m", "status_id", "breed_id", "origin_id", "is_assigned")


def apply_log(t: Ranch, collapse: bool = False) -> AppliedLog:
    """Judge and apply all posts of ``t.form_posts`` in seq order; with ``collapse`` repeated feedings are kept once."""
    t = _distinct_log(t)
    tables, verdicts = {"form_posts": t.form_posts}, []
    verdict = lambda rows: verdicts.append(rows.select("seq", "form", "reject_reason"))

    tables["staff"], judged = _staff(t)
    verdict(judged)
    posts, rows = _settled(t, "counterparties", "registry_code", V.counterparty_posts, "counterparty_new")
    verdict(posts)
    tables["counterparties"] = _overwritten(t, "counterparties", posts, rows, "counterparty_new",
                                            ["name", "surname", "phone", "tax_id", "registry_code", "type_id"])[1]
    posts, rows = _settled(t, "feed_lots", "name", V.feed_lot_posts, "feed_lot_new")
    verdict(posts)
    lots, tables["feed_lots"] = _overwritten(t, "feed_lots", posts, rows, "feed_lot_new", ["name", "quantity_kg", "unit_price", "bought_on"])
    lots = checkpointed(lots)
    medicines, judged = _medicines(t)
    tables |= medicines
    verdict(judged)

    herd = _herd(t)
    for judged in herd.verdicts:
        verdict(judged)
    for name, rows in (("trades", herd.trades), ("trade_lines", herd.lines)):
        tables[name] = conform(name, rows.filter("until IS NULL"))
    tables["animals"] = conform("animals", herd.versions.filter("next IS NULL"))

    deleted = checkpointed(herd.lives.filter("until IS NOT NULL").select("animal_id", "until"))
    first = _added(herd.posts, herd.lives, "animal_new", "animal_id").withColumn("weighed_on", F.col("born_on"))
    columns = ["seq", "weighed_on", "size_m", "weight_kg", "animal_id", "staff_id", _typed("note").alias("note")]
    added = _next_keys(t, "weighings", first.select(*columns).unionByName(_valid(herd.new_weighings, "weighing_new").select(*columns)))
    edits = herd.weighed.filter("form = 'weighing_edit'").withColumn("weighing_id", F.col("target_id"))
    tables["weighings"], done = _with_animals(t, "weighings", added, _valid(edits, "weighing_edit").withColumn("size_m", F.lit(None)),
                                              deleted, keep=("size_m",))
    verdict(_late(edits, done))

    tagged = herd.versions.select("tag", "animal_id", F.col("seq").alias("since"), F.col("next").alias("until"))
    treated = V.posts_of(t, "treatment_new", "treatment_edit").select("seq", V.field("tag").alias("tag"))
    owners = treated.join(tagged, "tag").filter(in_force("since", "until")).groupBy("seq").agg(F.min("animal_id").alias("animal_id"))
    judged = checkpointed(V.treatment_posts(t, owners))
    added = _next_keys(t, "treatments", _valid(judged, "treatment_new"))
    edits = judged.filter("form = 'treatment_edit'").withColumn("treatment_id", F.col("target_id"))
    tables["treatments"], done = _with_animals(t, "treatments", added, _valid(edits, "treatment_edit"), deleted)
    verdict(judged.filter("form = 'treatment_new'"))
    verdict(_late(edits, done))

    tables["feedings"], judged = _feedings(t, lots, herd.versions, deleted, collapse)
    verdict(judged)
    return AppliedLog(tables, checkpointed(reduce(DataFrame.union, verdicts)), herd.versions)
