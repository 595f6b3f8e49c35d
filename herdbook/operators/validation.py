"""Checks of submitted forms, giving each post the first rule it breaks.

Forms are validated as a whole batch, but with the result of applying them one
at a time in ``seq`` order: a business key (ear tag, registry code, feeding
date and lot) already claimed by a lower-seq valid post counts as taken, unless
both posts are about the same record.  Rather than replaying posts, the first
valid post per key is found with one aggregate and joined back, so the batch
stays distributed.

Every validator returns the distinct posts of its forms (a re-delivered seq is
one post) with the typed fields parsed and ``reject_reason``: NULL when the
post is valid, else the name of the first failing rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.joins import broadcast_if_small
from herdbook.functions.text import (
    ASCII_DIGITS,
    ascii_integer,
    in_range,
    is_alphabetic,
    is_blank,
    is_empty,
    is_letters_and_digits,
    is_measure,
    is_positive_digits,
    iso_day,
    plain_decimal,
    unsigned_decimal,
)
from herdbook.operators.feed import current_feed_lots
from herdbook.schema import BREED_RANGE, MEDICINE_FORM_RANGE
from herdbook.sources.tables import Ranch

POST_COLUMNS = ["seq", "form", "posted_at", "staff_id", "target_id", "fields", "animal_ids"]


def field(name: str) -> Column:
    return F.col(f"fields.{name}")


def all_posts(t: Ranch) -> DataFrame:
    """Distinct posts, one per seq."""
    return t.form_posts if t.distinct else t.form_posts.dropDuplicates(["seq"])


def posts_of(t: Ranch, *forms: str) -> DataFrame:
    """Distinct posts (one per seq) of the given forms."""
    posts = t.form_posts.filter(F.col("form").isin(*forms))
    return posts if t.distinct else posts.dropDuplicates(["seq"])


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else NULL."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _passes(rules: list[tuple[str, Column]]) -> Column:
    ok = F.lit(True)
    for _, failed in rules:
        ok = ok & ~F.coalesce(failed, F.lit(False))
    return ok


def _claimed_earlier(posts: DataFrame, key: str, eligible: str, owner: str = "seq") -> DataFrame:
    """Add ``_claimed``: a lower-seq post with ``eligible`` true and another ``owner`` has the same ``key``.

    Later posts of other owners are refused, so all valid posts of a key have the first one's owner.
    """
    first = (posts.filter(F.col(eligible)).groupBy(key).agg(F.min(F.struct("seq", F.col(owner).alias("owner"))).alias("_first")))
    return (posts.join(first, key, "left")
            .withColumn("_claimed", F.coalesce((F.col("seq") > F.col("_first.seq")) & (F.col(owner) != F.col("_first.owner")), F.lit(False)))
            .drop("_first"))


def _held_by_others(posts: DataFrame, holders: DataFrame, key: str) -> DataFrame:
    """Add ``_held``: a stored row other than the post's target carries ``key``.

    ``posts`` must carry ``_target_key``, the key value of the target row.
    """
    stored = holders.filter(F.col("since") < 0) if "since" in holders.columns else holders
    counts = stored.groupBy(key).agg(F.count(F.lit(1)).alias("_holders"))
    own = F.when((F.col("_target_key") == F.col(key)) & (F.col("_since") < 0), 1).otherwise(0)
    return (posts.join(counts, key, "left")
            .withColumn("_held", (F.coalesce(F.col("_holders"), F.lit(0)) - own) > 0)
            .drop("_holders"))


def _targets(posts: DataFrame, table: DataFrame, id_col: str, key_col: str | None = None) -> DataFrame:
    """Join each post to the row its ``target_id`` names; ``_target_found`` marks a hit.

    A table with the columns ``since`` and ``until`` holds rows that posts of the
    same log add or remove: the seqs of these posts (-1 for stored rows, NULL for
    rows that stay).  Such a row is found only by posts between the two.
    """
    lived = "since" in table.columns
    cols = [F.col(id_col).alias("target_id"), (F.col("since") if lived else F.lit(-1)).cast("long").alias("_since"),
            (F.col("until") if lived else F.lit(None)).cast("long").alias("_until")]
    if key_col is not None:
        cols.append(F.col(key_col).alias("_target_key"))
    there = (F.col("_since") < F.col("seq")) & (F.col("_until").isNull() | (F.col("seq") < F.col("_until")))
    return posts.join(table.select(*cols), "target_id", "left").withColumn("_target_found", F.when(there, F.lit(True)))


def _owner(new_form: str) -> Column:
    """The record a post is about: its target, or the record that it or an earlier post of the log adds."""
    return (F.when(F.col("form") == new_form, -1 - F.col("seq")).when(F.col("_since") >= 0, -1 - F.col("_since"))
            .otherwise(F.col("target_id")))


def _finish(df: DataFrame, rules: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    return df.select(*POST_COLUMNS, *keep, first_failure(rules).alias("reject_reason"))


# ---------------------------------------------------------------- animals

def animal_posts(t: Ranch) -> DataFrame:
    posts = _targets(posts_of(t, "animal_new", "animal_edit"), t.animals, "animal_id", "tag")
    posts = posts.withColumn("tag", field("tag"))
    edit = F.col("form") == "animal_edit"
    before = [
        ("target", edit & F.col("_target_found").isNull()),
        ("name", ~is_alphabetic(field("name"))),
        ("breed", ~in_range(ascii_integer(field("breed_id")), *BREED_RANGE)),
        ("born_on", iso_day(field("born_on")).isNull()),
        ("tag_blank", is_blank("tag")),
    ]
    after = [
        ("color", ~is_alphabetic(field("color"))),
        ("size", ~is_measure(field("size_m"))),
        ("weight", ~is_measure(field("weight_kg"))),
        ("origin", ~F.coalesce(field("origin_id").isin("1", "2"), F.lit(False))),
        ("photo", (F.col("form") == "animal_new") & is_blank(field("photo_url"))),
    ]
    posts = _held_by_others(posts, t.animals, "tag")
    posts = posts.withColumns({"_eligible": _passes(before + after) & ~F.col("_held"), "_owner": _owner("animal_new")})
    posts = _claimed_earlier(posts, "tag", "_eligible", "_owner")
    rules = before + [("tag_taken", F.col("_held") | F.col("_claimed"))] + after
    posts = posts.withColumns({
        "name": field("name"), "breed_id": ascii_integer(field("breed_id")),
        "born_on": iso_day(field("born_on")), "color": field("color"),
        "size_m": unsigned_decimal(field("size_m")), "weight_kg": unsigned_decimal(field("weight_kg")),
        "origin_id": ascii_integer(field("origin_id")), "photo_url": field("photo_url"), "note": field("note"),
    })
    return _finish(posts, rules, ["name", "breed_id", "born_on", "tag", "color", "size_m", "weight_kg",
                                  "origin_id", "photo_url", "note"])


# ---------------------------------------------------------- counterparties

def counterparty_posts(t: Ranch) -> DataFrame:
    posts = _targets(posts_of(t, "counterparty_new", "counterparty_edit"), t.counterparties, "counterparty_id",
                     "registry_code")
    posts = posts.withColumn("registry_code", field("registry_code"))
    edit = F.col("form") == "counterparty_edit"
    person = field("type_id") == "1"
    before = [
        ("target", edit & F.col("_target_found").isNull()),
        ("type", ~F.coalesce(field("type_id").isin("1", "2"), F.lit(False))),
        ("name", is_blank(field("name"))),
        ("registry_code", ~is_letters_and_digits("registry_code")),
    ]
    after = [
        ("surname", person & is_blank(field("surname"))),
        ("tax_id", is_blank(field("tax_id"))),
    ]
    posts = _held_by_others(posts, t.counterparties, "registry_code")
    posts = posts.withColumns({"_eligible": _passes(before + after) & ~F.col("_held"), "_owner": _owner("counterparty_new")})
    posts = _claimed_earlier(posts, "registry_code", "_eligible", "_owner")
    rules = before + [("registry_taken", F.col("_held") | F.col("_claimed"))] + after
    type_id = ascii_integer(field("type_id"))
    posts = posts.select(
        "*", field("name").alias("name"),
        F.when((type_id == 2) | is_empty(field("surname")), F.lit(None).cast("string"))
        .otherwise(field("surname")).alias("surname"),
        F.when(is_empty(field("phone")), F.lit(None).cast("string")).otherwise(field("phone")).alias("phone"),
        field("tax_id").alias("tax_id"), type_id.alias("type_id"))
    return _finish(posts, rules, ["name", "surname", "phone", "tax_id", "registry_code", "type_id"])


# --------------------------------------------------------------- feed lots

def feed_lot_posts(t: Ranch) -> DataFrame:
    posts = _targets(posts_of(t, "feed_lot_new", "feed_lot_edit"), t.feed_lots, "lot_id")
    price = plain_decimal(field("unit_price"))
    rules = [
        ("target", (F.col("form") == "feed_lot_edit") & F.col("_target_found").isNull()),
        ("name", is_blank(field("name"))),
        ("quantity", ~F.coalesce(field("quantity_kg").rlike(ASCII_DIGITS), F.lit(False))),
        ("price", price.isNull() | (price < 0)),
        ("bought_on", iso_day(field("bought_on")).isNull()),
    ]
    posts = posts.select("*", field("name").alias("name"),
                         field("quantity_kg").try_cast("double").alias("quantity_kg"),
                         price.alias("unit_price"), iso_day(field("bought_on")).alias("bought_on"))
    return _finish(posts, rules, ["name", "quantity_kg", "unit_price", "bought_on"])


# ----------------------------------------------------------------- feedings

def _typed_feedings(posts: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Feeding posts with their parsed fields, and the rules that need no table."""
    posts = posts.withColumns({"fed_on": iso_day(field("fed_on")), "lot_id": ascii_integer(field("lot_id")),
                               "quantity_kg": plain_decimal(field("quantity_kg"))})
    return posts, [
        ("fed_on", F.col("fed_on").isNull()),
        ("lot", ~is_positive_digits(field("lot_id"))),
        ("quantity", F.col("quantity_kg").isNull()),
    ]


def feeding_rules(posts: DataFrame) -> DataFrame:
    """First broken rule of feeding posts, among those that need no table."""
    posts, rules = _typed_feedings(posts)
    return _finish(posts, rules, ["fed_on", "lot_id", "quantity_kg"])


def feeding_posts(t: Ranch) -> DataFrame:
    posts, typed = _typed_feedings(posts_of(t, "feeding_new"))
    current = broadcast_if_small(current_feed_lots(t).select(F.col("lot_id").alias("_lot"),
                                                            F.lit(True).alias("_current")))
    posts = posts.join(current, F.col("lot_id") == F.col("_lot"), "left").drop("_lot")
    others = [*typed, ("not_current", F.col("_current").isNull())]
    keyed = F.col("fed_on").isNotNull() & F.col("lot_id").isNotNull()
    stored = (t.feedings.select("fed_on", "lot_id").distinct().withColumn("_stored", F.lit(True)))
    posts = (posts.withColumn("_eligible", keyed & _passes(others))
             .join(stored, ["fed_on", "lot_id"], "left")
             .withColumn("_key", F.when(keyed, F.struct("fed_on", "lot_id"))))
    posts = _claimed_earlier(posts, "_key", "_eligible")
    duplicate = keyed & (F.col("_stored").isNotNull() | F.col("_claimed"))
    return _finish(posts, [("duplicate", duplicate)] + others, ["fed_on", "lot_id", "quantity_kg"])


# ---------------------------------------------------------------- medicines

def medicine_posts(t: Ranch) -> DataFrame:
    posts = _targets(posts_of(t, "medicine_new", "medicine_edit"), t.medicine_packs, "pack_id")
    price = plain_decimal(field("price"))
    rules = [
        ("target", (F.col("form") == "medicine_edit") & F.col("_target_found").isNull()),
        ("name", is_blank(field("name"))),
        ("form", ~in_range(ascii_integer(field("form_id")), *MEDICINE_FORM_RANGE)),
        ("content", ~F.coalesce(field("content").rlike(ASCII_DIGITS), F.lit(False))),
        ("stock", ~is_positive_digits(field("stock"))),
        ("price", price.isNull() | (price < 0)),
    ]
    posts = posts.select("*", field("name").alias("name"), ascii_integer(field("form_id")).alias("form_id"),
                         field("content").try_cast("double").alias("content"),
                         ascii_integer(field("stock")).try_cast("int").alias("stock"), price.alias("price"))
    return _finish(posts, rules, ["name", "form_id", "content", "stock", "price"])


# --------------------------------------------------------------- treatments

def treatment_posts(t: Ranch, owners: DataFrame | None = None) -> DataFrame:
    """``owners`` (seq, animal_id) may say which animal had each post's tag; then targets are not looked up either."""
    posts = posts_of(t, "treatment_new", "treatment_edit").withColumn("tag", field("tag"))
    if owners is None:
        posts = _targets(posts, t.treatments, "treatment_id")
        posts = posts.join(t.animals.groupBy("tag").agg(F.min("animal_id").alias("animal_id")), "tag", "left")
    else:
        posts = posts.join(owners, "seq", "left").withColumn("_target_found", F.lit(True))
    rules = [
        ("target", (F.col("form") == "treatment_edit") & F.col("_target_found").isNull()),
        ("tag", is_blank("tag")),
        ("dose", is_blank(field("dose"))),
        ("diagnosis", is_empty(field("diagnosis"))),
        ("disease", ~is_positive_digits(field("disease_id"))),
        ("medicine", ~is_positive_digits(field("medicine_id"))),
        ("unknown_tag", F.col("animal_id").isNull()),
        ("treated_on", iso_day(field("treated_on")).isNull()),
    ]
    posts = posts.select("*", field("dose").alias("dose"), iso_day(field("treated_on")).alias("treated_on"),
                         field("diagnosis").alias("diagnosis"),
                         ascii_integer(field("medicine_id")).alias("medicine_id"),
                         ascii_integer(field("disease_id")).alias("disease_id"))
    return _finish(posts, rules, ["tag", "animal_id", "dose", "treated_on", "diagnosis", "medicine_id",
                                  "disease_id"])


# ---------------------------------------------------------------- weighings

def weighing_posts(t: Ranch, find_target: bool = True) -> DataFrame:
    """With ``find_target`` false, edits are not asked whether their weighing exists."""
    posts = posts_of(t, "weighing_new", "weighing_edit")
    posts = _targets(posts, t.weighings, "weighing_id") if find_target else posts.withColumn("_target_found", F.lit(True))
    size = plain_decimal(field("size_m"))
    weight = plain_decimal(field("weight_kg"))
    rules = [
        ("target", (F.col("form") == "weighing_edit") & F.col("_target_found").isNull()),
        ("weighed_on", iso_day(field("weighed_on")).isNull()),
        ("animal", ~is_positive_digits(field("animal_id"))),
        ("size", (F.col("form") == "weighing_new") & ~F.coalesce(size >= 1, F.lit(False))),
        ("weight", ~F.coalesce(weight >= 1, F.lit(False))),
    ]
    posts = posts.select("*", iso_day(field("weighed_on")).alias("weighed_on"),
                         ascii_integer(field("animal_id")).alias("animal_id"), size.alias("size_m"),
                         weight.alias("weight_kg"), field("note").alias("note"))
    return _finish(posts, rules, ["weighed_on", "animal_id", "size_m", "weight_kg", "note"])


# ------------------------------------------------------------------- trades

def trade_posts(t: Ranch, forms: tuple[str, ...] = ("purchase_new", "sale_new")) -> DataFrame:
    posts = posts_of(t, *forms)
    amount = plain_decimal(field("amount"))
    n = F.coalesce(F.size("animal_ids"), F.lit(0))
    n = F.when(F.col("animal_ids").isNull(), F.lit(0)).otherwise(n)
    kind = field("kind")
    animals_ok = F.coalesce((kind == "single") & (n == 1), F.lit(False)) | F.coalesce((kind == "lot") & (n >= 2),
                                                                                      F.lit(False))
    rules = [
        ("traded_on", iso_day(field("traded_on")).isNull()),
        ("counterparty", ~F.coalesce(field("counterparty_id").rlike(ASCII_DIGITS), F.lit(False))),
        ("amount", amount.isNull()),
        ("document", is_empty(field("document_url"))),
        ("animals", ~animals_ok),
    ]
    posts = posts.select("*", iso_day(field("traded_on")).alias("traded_on"),
                         ascii_integer(field("counterparty_id")).alias("counterparty_id"), amount.alias("amount"),
                         field("document_url").alias("document_url"))
    return _finish(posts, rules, ["traded_on", "counterparty_id", "amount", "document_url"])


def _verdicts(df: DataFrame) -> DataFrame:
    return df.select("seq", "form", "reject_reason")


def validate_animal_posts(t: Ranch) -> DataFrame:
    """First broken rule of each animal registration and edit post."""
    return _verdicts(animal_posts(t))


def validate_counterparty_posts(t: Ranch) -> DataFrame:
    """First broken rule of each customer or supplier post."""
    return _verdicts(counterparty_posts(t))


def validate_feed_lot_posts(t: Ranch) -> DataFrame:
    """First broken rule of each feed purchase post."""
    return _verdicts(feed_lot_posts(t))


def validate_feeding_posts(t: Ranch) -> DataFrame:
    """First broken rule of each feeding event post."""
    return _verdicts(feeding_posts(t))


def validate_medicine_posts(t: Ranch) -> DataFrame:
    """First broken rule of each medicine receipt or pack edit post."""
    return _verdicts(medicine_posts(t))


def validate_treatment_posts(t: Ranch) -> DataFrame:
    """First broken rule of each treatment post."""
    return _verdicts(treatment_posts(t))


def validate_weighing_posts(t: Ranch) -> DataFrame:
    """First broken rule of each weighing post."""
    return _verdicts(weighing_posts(t))


def validate_trade_posts(t: Ranch) -> DataFrame:
    """First broken rule of each purchase or sale post."""
    return _verdicts(trade_posts(t))


# ------------------------------------------------------------------ jobs

def validate_animal_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_animal_posts(Ranch.open(spark, root))


def validate_counterparty_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_counterparty_posts(Ranch.open(spark, root))


def validate_feed_lot_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_feed_lot_posts(Ranch.open(spark, root))


def validate_feeding_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_feeding_posts(Ranch.open(spark, root))


def validate_medicine_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_medicine_posts(Ranch.open(spark, root))


def validate_treatment_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_treatment_posts(Ranch.open(spark, root))


def validate_weighing_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_weighing_posts(Ranch.open(spark, root))


def validate_trade_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_trade_posts(Ranch.open(spark, root))


# ------------------------------------------------------------ reference SQL

def _blank(x: str) -> str:
    return rf"({x} IS NULL OR regexp_full_match({x}, '\s*'))"


def _empty(x: str) -> str:
    return f"({x} IS NULL OR {x} = '')"


def _alpha(x: str) -> str:
    return rf"COALESCE(regexp_full_match({x}, '\p{{L}}+'), FALSE)"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _dec(x: str) -> str:
    return (rf"(CASE WHEN regexp_full_match({x}, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
            f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)")


def _day(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def _measure(x: str) -> str:
    return (rf"COALESCE(regexp_full_match({x}, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
            f"AND TRY_CAST({x} AS DOUBLE) >= 1, FALSE)")


def _positive(x: str) -> str:
    return f"COALESCE(regexp_full_match({x}, '[0-9]+') AND regexp_matches({x}, '[1-9]'), FALSE)"


def _between(x: str, lo: int, hi: int) -> str:
    return f"COALESCE({x} BETWEEN {lo} AND {hi}, FALSE)"


def _case(rules: list[tuple[str, str]]) -> str:
    return "CASE " + " ".join(f"WHEN COALESCE({cond}, FALSE) THEN '{name}'" for name, cond in rules) + " END"


def _posts(forms: str) -> str:
    return f"p AS (SELECT DISTINCT ON (seq) * FROM form_posts WHERE form IN ({forms}) ORDER BY seq)"


def _keyed_sql(forms, table, id_col, key, field_key, before, after, taken_name):
    flags = ", ".join(f"COALESCE({c}, FALSE) AS f{i}" for i, (_, c) in enumerate(before + after))
    ok = " AND ".join(f"NOT f{i}" for i in range(len(before + after)))
    rules = ([(n, f"f{i}") for i, (n, _) in enumerate(before)]
             + [(taken_name, "held OR COALESCE(q.seq > m.first AND q.owner <> m.owner, FALSE)")]
             + [(n, f"f{i + len(before)}") for i, (n, _) in enumerate(after)])
    return f"""
WITH {_posts(forms)},
q0 AS (SELECT p.*, p.fields.{field_key} AS k, x.{id_col} IS NOT NULL AS found, x.{key} AS target_key
       FROM p LEFT JOIN {table} x ON x.{id_col} = p.target_id),
h AS (SELECT {key} AS k, COUNT(*) AS n FROM {table} GROUP BY 1),
q AS (SELECT q0.*, {flags}, CASE WHEN form LIKE '%_new' THEN -1 - seq ELSE target_id END AS owner,
             COALESCE(h.n, 0) - CASE WHEN q0.target_key = q0.k THEN 1 ELSE 0 END > 0 AS held
      FROM q0 LEFT JOIN h USING (k)),
m AS (SELECT k, MIN(seq) AS first, ARG_MIN(owner, seq) AS owner FROM q WHERE {ok} AND NOT held GROUP BY k)
SELECT q.seq, q.form, {_case(rules)} FROM q LEFT JOIN m USING (k)
"""


VALIDATE_ANIMAL_POSTS_SQL = _keyed_sql(
    "'animal_new', 'animal_edit'", "animals", "animal_id", "tag", "tag",
    [("target", "form = 'animal_edit' AND NOT found"), ("name", f"NOT {_alpha('fields.name')}"),
     ("breed", f"NOT {_between(_int('fields.breed_id'), 1, 11)}"), ("born_on", f"{_day('fields.born_on')} IS NULL"),
     ("tag_blank", _blank("fields.tag"))],
    [("color", f"NOT {_alpha('fields.color')}"), ("size", f"NOT {_measure('fields.size_m')}"),
     ("weight", f"NOT {_measure('fields.weight_kg')}"),
     ("origin", "NOT COALESCE(fields.origin_id IN ('1', '2'), FALSE)"),
     ("photo", f"form = 'animal_new' AND {_blank('fields.photo_url')}")],
    "tag_taken")

VALIDATE_COUNTERPARTY_POSTS_SQL = _keyed_sql(
    "'counterparty_new', 'counterparty_edit'", "counterparties", "counterparty_id", "registry_code", "registry_code",
    [("target", "form = 'counterparty_edit' AND NOT found"),
     ("type", "NOT COALESCE(fields.type_id IN ('1', '2'), FALSE)"), ("name", _blank("fields.name")),
     ("registry_code", r"NOT COALESCE(regexp_full_match(fields.registry_code, '[\p{L}\p{Nd}]+'), FALSE)")],
    [("surname", f"fields.type_id = '1' AND {_blank('fields.surname')}"), ("tax_id", _blank("fields.tax_id"))],
    "registry_taken")

VALIDATE_FEED_LOT_POSTS_SQL = f"""
WITH {_posts("'feed_lot_new', 'feed_lot_edit'")}
SELECT seq, form, {_case([
    ("target", "form = 'feed_lot_edit' AND target_id NOT IN (SELECT lot_id FROM feed_lots) "
               "OR form = 'feed_lot_edit' AND target_id IS NULL"),
    ("name", _blank("fields.name")),
    ("quantity", "NOT COALESCE(regexp_full_match(fields.quantity_kg, '[0-9]+'), FALSE)"),
    ("price", f"{_dec('fields.unit_price')} IS NULL OR {_dec('fields.unit_price')} < 0"),
    ("bought_on", f"{_day('fields.bought_on')} IS NULL")])}
FROM p
"""

VALIDATE_FEEDING_POSTS_SQL = f"""
WITH {_posts("'feeding_new'")},
cur AS (SELECT MAX(lot_id) AS lot FROM feed_lots GROUP BY name),
q AS (SELECT p.seq, p.form, {_day('fields.fed_on')} AS d, {_int('fields.lot_id')} AS lot, fields.lot_id AS lot_text,
             {_dec('fields.quantity_kg')} AS qty FROM p),
r AS (SELECT q.*, d IS NULL AS f0, NOT {_positive('lot_text')} AS f1, qty IS NULL AS f2,
             lot NOT IN (SELECT lot FROM cur) OR lot IS NULL AS f3 FROM q),
m AS (SELECT d, lot, MIN(seq) AS first FROM r WHERE d IS NOT NULL AND lot IS NOT NULL
      AND NOT f0 AND NOT f1 AND NOT f2 AND NOT f3 GROUP BY 1, 2),
s AS (SELECT DISTINCT fed_on AS d, lot_id AS lot FROM feedings)
SELECT r.seq, r.form, {_case([
    ("duplicate", "r.d IS NOT NULL AND r.lot IS NOT NULL AND (s.d IS NOT NULL OR COALESCE(r.seq > m.first, FALSE))"),
    ("fed_on", "f0"), ("lot", "f1"), ("quantity", "f2"), ("not_current", "f3")])}
FROM r LEFT JOIN m USING (d, lot) LEFT JOIN s USING (d, lot)
"""

VALIDATE_MEDICINE_POSTS_SQL = f"""
WITH {_posts("'medicine_new', 'medicine_edit'")}
SELECT seq, form, {_case([
    ("target", "form = 'medicine_edit' AND (target_id IS NULL OR target_id NOT IN (SELECT pack_id FROM medicine_packs))"),
    ("name", _blank("fields.name")),
    ("form", f"NOT {_between(_int('fields.form_id'), 1, 19)}"),
    ("content", "NOT COALESCE(regexp_full_match(fields.content, '[0-9]+'), FALSE)"),
    ("stock", f"NOT {_positive('fields.stock')}"),
    ("price", f"{_dec('fields.price')} IS NULL OR {_dec('fields.price')} < 0")])}
FROM p
"""

VALIDATE_TREATMENT_POSTS_SQL = f"""
WITH {_posts("'treatment_new', 'treatment_edit'")}
SELECT seq, form, {_case([
    ("target", "form = 'treatment_edit' AND (target_id IS NULL OR target_id NOT IN (SELECT treatment_id FROM treatments))"),
    ("tag", _blank("fields.tag")), ("dose", _blank("fields.dose")), ("diagnosis", _empty("fields.diagnosis")),
    ("disease", f"NOT {_positive('fields.disease_id')}"),
    ("medicine", f"NOT {_positive('fields.medicine_id')}"),
    ("unknown_tag", "fields.tag NOT IN (SELECT tag FROM animals)"),
    ("treated_on", f"{_day('fields.treated_on')} IS NULL")])}
FROM p
"""

VALIDATE_WEIGHING_POSTS_SQL = f"""
WITH {_posts("'weighing_new', 'weighing_edit'")}
SELECT seq, form, {_case([
    ("target", "form = 'weighing_edit' AND (target_id IS NULL OR target_id NOT IN (SELECT weighing_id FROM weighings))"),
    ("weighed_on", f"{_day('fields.weighed_on')} IS NULL"),
    ("animal", f"NOT {_positive('fields.animal_id')}"),
    ("size", f"form = 'weighing_new' AND NOT COALESCE({_dec('fields.size_m')} >= 1, FALSE)"),
    ("weight", f"NOT COALESCE({_dec('fields.weight_kg')} >= 1, FALSE)")])}
FROM p
"""

VALIDATE_TRADE_POSTS_SQL = f"""
WITH {_posts("'purchase_new', 'sale_new'")}
SELECT seq, form, {_case([
    ("traded_on", f"{_day('fields.traded_on')} IS NULL"),
    ("counterparty", "NOT COALESCE(regexp_full_match(fields.counterparty_id, '[0-9]+'), FALSE)"),
    ("amount", f"{_dec('fields.amount')} IS NULL"),
    ("document", _empty("fields.document_url")),
    ("animals", "NOT (COALESCE(fields.kind = 'single' AND len(animal_ids) = 1, FALSE) "
                "OR COALESCE(fields.kind = 'lot' AND len(animal_ids) >= 2, FALSE))")])}
FROM p
"""


# ----------------------------------------------------------- every form

def target_posts(t: Ranch) -> DataFrame:
    """Verdicts of the forms that only name a target: deaths, deletions, toggles and voids."""
    posts = posts_of(t, "animal_dead", "animal_delete", "staff_toggle", "purchase_void", "sale_void")
    animals = t.animals.select(F.col("animal_id").alias("_id"), F.lit("animal").alias("_kind"))
    staff = t.staff.select(F.col("staff_id").alias("_id"), F.lit("staff").alias("_kind"))
    trades = t.trades.select(F.col("trade_id").alias("_id"), F.concat(F.lit("trade_"), F.col("side")).alias("_kind"))
    wanted = (F.when(F.col("form").isin("animal_dead", "animal_delete"), F.lit("animal"))
              .when(F.col("form") == "staff_toggle", F.lit("staff"))
              .when(F.col("form") == "purchase_void", F.lit("trade_purchase"))
              .otherwise(F.lit("trade_sale")))
    known = (animals.unionByName(staff).unionByName(trades)
             .select(F.col("_id").alias("target_id"), F.col("_kind").alias("_want"), F.lit(True).alias("_found")))
    judged = posts.withColumn("_want", wanted).join(known, ["target_id", "_want"], "left")
    return judged.select("seq", "form", F.when(F.col("_found").isNull(), F.lit("target")).alias("reject_reason"))


def feeding_void_posts(t: Ranch) -> DataFrame:
    posts = posts_of(t, "feeding_void")
    counts = iso_day(field("fed_on")).isNotNull() & ~is_empty(field("name"))
    return posts.select("seq", "form", F.when(~counts, F.lit("invalid")).alias("reject_reason"))


def staff_posts(t: Ranch) -> DataFrame:
    posts = posts_of(t, "staff_new")
    name, surname = field("name"), field("surname")
    stored = t.staff.select("username").distinct().withColumn("_stored", F.lit(True))
    posts = (posts.withColumn("username", F.lower(F.concat(F.substring(name, 1, 1), surname)))
             .withColumn("_eligible", ~is_blank(name) & ~is_blank(surname))
             .join(stored, "username", "left"))
    posts = _claimed_earlier(posts, "username", "_eligible")
    reason = (F.when(~F.col("_eligible"), F.lit("blank"))
              .when(F.col("_stored").isNotNull() | F.col("_claimed"), F.lit("taken")))
    return posts.select(*POST_COLUMNS, "username", reason.alias("reject_reason"))


def all_verdicts(t: Ranch) -> DataFrame:
    """One verdict per distinct seq over every form, judged against the stored tables."""
    parts = [animal_posts(t), counterparty_posts(t), feed_lot_posts(t), feeding_posts(t), medicine_posts(t),
             treatment_posts(t), weighing_posts(t), trade_posts(t), staff_posts(t)]
    verdicts = [_verdicts(p) for p in parts] + [target_posts(t), feeding_void_posts(t)]
    out = verdicts[0]
    for v in verdicts[1:]:
        out = out.unionByName(v)
    return out
