"""Trades: per-counterparty histories, ledgers and their consistency checks.

A trade header (purchase or sale) carries one total amount for one or more
animals; ``trade_lines`` name the animals.  The header amount is never a
per-animal price: listings repeat it per line as ``trade_amount`` and only the
lifetime-margin view splits it evenly over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.joins import broadcast_if_small
from herdbook.sources.tables import Ranch

LEDGER_ANIMAL = ["line_id", "animal_id", "tag", "name", "breed_id", "size_m", "weight_kg"]


def counterparty_trades(t: Ranch) -> DataFrame:
    """One row per traded animal with its counterparty and the trade's whole amount."""
    counterparties = t.counterparties.select("counterparty_id", F.col("name").alias("counterparty_name"))
    trades = t.trades.select("trade_id", "side", "traded_on", F.col("amount").cast("double").alias("trade_amount"),
                             "counterparty_id")
    animals = t.animals.select("animal_id", "tag", F.col("name").alias("animal_name"))
    return (t.trade_lines.join(trades, "trade_id").join(counterparties, "counterparty_id").join(animals, "animal_id")
            .select("line_id", "counterparty_id", "counterparty_name", "side", "trade_id", "traded_on",
                    "trade_amount", "animal_id", "tag", "animal_name"))


def _two_decimals(c):
    return F.round(c, 2).cast("decimal(18,2)").cast("string")


def ledger(t: Ranch, side: str, party_name: str) -> DataFrame:
    """One row per trade of ``side`` with its animals as a struct array and as aligned text lists.

    Trades whose staff or counterparty is missing, or with no line of an
    existing animal, drop out.  Animal values are the current ones.
    """
    staff = broadcast_if_small(t.staff.select("staff_id", F.col("name").alias("staff_name")))
    parties = t.counterparties.select("counterparty_id", F.col("name").alias(party_name))
    headers = (t.trades.filter(F.col("side") == side)
               .join(staff, "staff_id").join(parties, "counterparty_id")
               .select("trade_id", "traded_on", F.col("amount").cast("double").alias("amount"), "document_url",
                       "head_count", "staff_name", party_name))
    animals = t.animals.select("animal_id", "tag", "name", "breed_id",
                               F.col("size_m").cast("double").alias("size_m"),
                               F.col("weight_kg").cast("double").alias("weight_kg"))
    lines = (t.trade_lines.join(headers.select("trade_id"), "trade_id", "left_semi")
             .join(animals, "animal_id")
             .groupBy("trade_id")
             .agg(F.array_sort(F.collect_list(F.struct(*LEDGER_ANIMAL))).alias("animals")))
    a = F.col("animals")
    return (headers.join(lines, "trade_id")
            .select("trade_id", "traded_on", "amount", "document_url", "head_count", "staff_name", party_name,
                    F.array_join(F.transform(a, lambda x: x["name"]), ", ").alias("animal_names"),
                    F.array_join(F.transform(a, lambda x: x["tag"]), ", ").alias("tags"),
                    F.array_join(F.transform(a, lambda x: x["breed_id"].cast("string")), ", ").alias("breed_ids"),
                    F.array_join(F.transform(a, lambda x: _two_decimals(x["size_m"])), ", ").alias("sizes"),
                    F.array_join(F.transform(a, lambda x: _two_decimals(x["weight_kg"])), ", ").alias("weights"),
                    "animals"))


def sales_ledger(t: Ranch) -> DataFrame:
    return ledger(t, "sale", "customer_name")


def purchase_ledger(t: Ranch) -> DataFrame:
    return ledger(t, "purchase", "supplier_name")


def ledger_lines(ledger_df: DataFrame, side: str) -> DataFrame:
    """Unnest a ledger into one row per animal with its 1-based position in the trade."""
    return (ledger_df.select("trade_id", F.posexplode("animals").alias("pos", "a"))
            .select("trade_id", F.lit(side).alias("side"), (F.col("pos") + 1).cast("int").alias("position"),
                    *[F.col("a")[c].alias(c) for c in LEDGER_ANIMAL]))


def all_ledger_lines(t: Ranch) -> DataFrame:
    return ledger_lines(sales_ledger(t), "sale").unionByName(ledger_lines(purchase_ledger(t), "purchase"))


def _line_stats(t: Ranch) -> DataFrame:
    return (t.trade_lines.groupBy("trade_id")
            .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("animal_id").alias("distinct_animals")))


def trade_header_mismatch(t: Ranch) -> DataFrame:
    """Trades whose head count disagrees with their lines, trades with no line included."""
    joined = t.trades.select("trade_id", "side", "head_count").join(_line_stats(t), "trade_id", "left")
    lines = F.coalesce("line_count", F.lit(0))
    animals = F.coalesce("distinct_animals", F.lit(0))
    return (joined.select("trade_id", "side", "head_count", lines.alias("line_count"),
                          animals.alias("distinct_animals"))
            .filter((F.col("head_count") != F.col("line_count"))
                    | (F.col("line_count") != F.col("distinct_animals"))))


def status_trade_reconciliation(t: Ranch) -> DataFrame:
    """Animals whose status or assignment contradicts the trade lines naming them."""
    sides = t.trades.select("trade_id", "side")
    per_animal = (t.trade_lines.join(sides, "trade_id")
                  .groupBy("animal_id")
                  .agg(F.count_if(F.col("side") == "sale").alias("sold_lines"),
                       F.count_if(F.col("side") == "purchase").alias("bought_lines"),
                       F.count_distinct(F.when(F.col("side") == "sale", F.col("trade_id"))).alias("sale_trades")))
    a = t.animals.select("animal_id", "status_id", "origin_id", "is_assigned").join(per_animal, "animal_id", "left")
    sold = F.coalesce("sold_lines", F.lit(0))
    bought = F.coalesce("bought_lines", F.lit(0))
    issues = F.array(
        F.when((F.col("status_id") == 2) & (sold == 0), F.lit("sold_without_sale")),
        F.when((sold > 0) & (F.col("status_id") != 2), F.lit("sale_but_not_sold")),
        F.when(F.coalesce("sale_trades", F.lit(0)) >= 2, F.lit("sold_twice")),
        F.when((F.col("origin_id") == 2) & F.col("is_assigned") & (bought == 0), F.lit("assigned_without_purchase")),
        F.when(~F.col("is_assigned") & (bought > 0), F.lit("unassigned_with_purchase")),
    )
    return (a.select("animal_id", "status_id", sold.alias("sold_lines"), bought.alias("bought_lines"),
                     F.explode(F.array_compact(issues)).alias("issue"))
            .select("animal_id", "issue", "status_id", "sold_lines", "bought_lines"))


def _zero(c: str, empty=0):
    return F.coalesce(F.col(c), F.lit(empty)).alias(c)


def counterparty_trade_summary(t: Ranch) -> DataFrame:
    """Per counterparty: purchases and sales by count and value, animals traded, trade dates."""
    amount = F.col("amount").cast("double")
    headers = (t.trades.groupBy("counterparty_id")
               .agg(F.count_if(F.col("side") == "purchase").alias("purchases"),
                    F.sum(F.when(F.col("side") == "purchase", amount)).alias("purchase_amount"),
                    F.count_if(F.col("side") == "sale").alias("sales"),
                    F.sum(F.when(F.col("side") == "sale", amount)).alias("sale_amount"),
                    F.min("traded_on").alias("first_trade_on"), F.max("traded_on").alias("last_trade_on")))
    animals = (t.trade_lines.join(t.trades.select("trade_id", "side", "counterparty_id"), "trade_id")
               .groupBy("counterparty_id")
               .agg(F.count_distinct(F.when(F.col("side") == "purchase", F.col("animal_id"))).alias("animals_bought"),
                    F.count_distinct(F.when(F.col("side") == "sale", F.col("animal_id"))).alias("animals_sold")))
    return (t.counterparties.select("counterparty_id", "name")
            .join(headers, "counterparty_id", "left").join(animals, "counterparty_id", "left")
            .select("counterparty_id", "name", _zero("purchases"), _zero("purchase_amount", 0.0), _zero("sales"),
                    _zero("sale_amount", 0.0), _zero("animals_bought"), _zero("animals_sold"), "first_trade_on", "last_trade_on"))


# ------------------------------------------------------------------ jobs

def counterparty_trades_job(spark: SparkSession, root: str) -> DataFrame:
    return counterparty_trades(Ranch.open(spark, root))


def ledger_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return all_ledger_lines(Ranch.open(spark, root))


def trade_header_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return trade_header_mismatch(Ranch.open(spark, root))


def status_trade_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return status_trade_reconciliation(Ranch.open(spark, root))


def counterparty_trade_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return counterparty_trade_summary(Ranch.open(spark, root))


# ------------------------------------------------------------ reference SQL

COUNTERPARTY_TRADES_SQL = """
SELECT l.line_id, c.counterparty_id, c.name, t.side, t.trade_id, t.traded_on, CAST(t.amount AS DOUBLE),
       a.animal_id, a.tag, a.name
FROM trade_lines l JOIN trades t USING (trade_id) JOIN counterparties c USING (counterparty_id)
JOIN animals a ON a.animal_id = l.animal_id
"""


def _ledger_sql(side: str) -> str:
    return f"""
WITH h AS (SELECT t.*, s.name AS staff_name, c.name AS party FROM trades t
           JOIN staff s USING (staff_id) JOIN counterparties c USING (counterparty_id) WHERE t.side = '{side}'),
l AS (SELECT l.trade_id, l.line_id, a.animal_id, a.tag, a.name, a.breed_id, CAST(a.size_m AS DOUBLE) AS size_m,
             CAST(a.weight_kg AS DOUBLE) AS weight_kg
      FROM trade_lines l JOIN animals a USING (animal_id)),
g AS (SELECT trade_id,
             string_agg(name, ', ' ORDER BY line_id) AS names, string_agg(tag, ', ' ORDER BY line_id) AS tags,
             string_agg(CAST(breed_id AS VARCHAR), ', ' ORDER BY line_id) AS breeds,
             string_agg(CAST(CAST(ROUND(size_m, 2) AS DECIMAL(18,2)) AS VARCHAR), ', ' ORDER BY line_id) AS sizes,
             string_agg(CAST(CAST(ROUND(weight_kg, 2) AS DECIMAL(18,2)) AS VARCHAR), ', ' ORDER BY line_id) AS weights,
             list({{'line_id': line_id, 'animal_id': animal_id, 'tag': tag, 'name': name, 'breed_id': breed_id,
                   'size_m': size_m, 'weight_kg': weight_kg}} ORDER BY line_id) AS animals
      FROM l GROUP BY trade_id)
SELECT h.trade_id, h.traded_on, CAST(h.amount AS DOUBLE), h.document_url, h.head_count, h.staff_name, h.party,
       g.names, g.tags, g.breeds, g.sizes, g.weights, g.animals
FROM h JOIN g USING (trade_id)
"""


SALES_LEDGER_SQL = _ledger_sql("sale")
PURCHASE_LEDGER_SQL = _ledger_sql("purchase")

LEDGER_LINES_SQL = """
WITH h AS (SELECT t.trade_id, t.side FROM trades t JOIN staff s USING (staff_id)
           JOIN counterparties c USING (counterparty_id))
SELECT h.trade_id, h.side, CAST(ROW_NUMBER() OVER (PARTITION BY h.trade_id ORDER BY l.line_id) AS INTEGER),
       l.line_id, a.animal_id, a.tag, a.name, a.breed_id, CAST(a.size_m AS DOUBLE), CAST(a.weight_kg AS DOUBLE)
FROM h JOIN trade_lines l USING (trade_id) JOIN animals a ON a.animal_id = l.animal_id
"""

TRADE_HEADER_MISMATCH_SQL = """
WITH s AS (SELECT trade_id, COUNT(*) AS n, COUNT(DISTINCT animal_id) AS d FROM trade_lines GROUP BY trade_id)
SELECT trade_id, side, head_count, COALESCE(n, 0), COALESCE(d, 0)
FROM trades LEFT JOIN s USING (trade_id)
WHERE head_count <> COALESCE(n, 0) OR COALESCE(n, 0) <> COALESCE(d, 0)
"""

STATUS_TRADE_RECONCILIATION_SQL = """
WITH p AS (SELECT l.animal_id, COUNT(*) FILTER (WHERE t.side = 'sale') AS sold,
                  COUNT(*) FILTER (WHERE t.side = 'purchase') AS bought,
                  COUNT(DISTINCT t.trade_id) FILTER (WHERE t.side = 'sale') AS st
           FROM trade_lines l JOIN trades t USING (trade_id) GROUP BY l.animal_id),
a AS (SELECT a.animal_id, a.status_id, a.origin_id, a.is_assigned, COALESCE(sold, 0) AS sold,
             COALESCE(bought, 0) AS bought, COALESCE(st, 0) AS st
      FROM animals a LEFT JOIN p USING (animal_id)),
i AS (SELECT animal_id, 'sold_without_sale' AS issue, status_id, sold, bought FROM a WHERE status_id = 2 AND sold = 0
      UNION ALL SELECT animal_id, 'sale_but_not_sold', status_id, sold, bought FROM a WHERE sold > 0 AND status_id <> 2
      UNION ALL SELECT animal_id, 'sold_twice', status_id, sold, bought FROM a WHERE st >= 2
      UNION ALL SELECT animal_id, 'assigned_without_purchase', status_id, sold, bought FROM a
                WHERE origin_id = 2 AND is_assigned AND bought = 0
      UNION ALL SELECT animal_id, 'unassigned_with_purchase', status_id, sold, bought FROM a
                WHERE NOT is_assigned AND bought > 0)
SELECT * FROM i
"""

COUNTERPARTY_TRADE_SUMMARY_SQL = """
WITH h AS (SELECT counterparty_id,
                  COUNT(*) FILTER (WHERE side = 'purchase') AS p,
                  SUM(CAST(amount AS DOUBLE)) FILTER (WHERE side = 'purchase') AS pa,
                  COUNT(*) FILTER (WHERE side = 'sale') AS s,
                  SUM(CAST(amount AS DOUBLE)) FILTER (WHERE side = 'sale') AS sa,
                  MIN(traded_on) AS f, MAX(traded_on) AS l
           FROM trades GROUP BY counterparty_id),
an AS (SELECT t.counterparty_id,
              COUNT(DISTINCT l.animal_id) FILTER (WHERE t.side = 'purchase') AS ab,
              COUNT(DISTINCT l.animal_id) FILTER (WHERE t.side = 'sale') AS asold
       FROM trade_lines l JOIN trades t USING (trade_id) GROUP BY t.counterparty_id)
SELECT c.counterparty_id, c.name, COALESCE(p, 0), COALESCE(pa, 0), COALESCE(s, 0), COALESCE(sa, 0),
       COALESCE(ab, 0), COALESCE(asold, 0), f, l
FROM counterparties c LEFT JOIN h USING (counterparty_id) LEFT JOIN an USING (counterparty_id)
"""


def trade_weights(t: Ranch) -> DataFrame:
    """Each traded animal's weight at trade time and the price per kg of its share of the amount.

    An as-of join: every line of an existing trade meets the animal's latest
    weighing dated on or before the trade date (ties to the higher id).  The
    join is on the animal, so it fans out only over one animal's own
    weighings; ``max`` over (date, id) then keeps one weighing per line.
    """
    lines_per_trade = t.trade_lines.groupBy("trade_id").agg(F.count(F.lit(1)).alias("n"))
    trades = (t.trades.select("trade_id", "side", "traded_on", F.col("amount").cast("double").alias("amount"))
              .join(lines_per_trade, "trade_id"))
    lines = (t.trade_lines.join(trades, "trade_id")
             .join(t.animals.select("animal_id", F.col("weight_kg").cast("double").alias("current_weight_kg")),
                   "animal_id")
             .withColumn("line_amount", F.col("amount") / F.col("n")))
    weighings = t.weighings.select("animal_id", "weighed_on", "weighing_id",
                                   F.col("weight_kg").cast("double").alias("w"))
    at_trade = (lines.select("line_id", "animal_id", "traded_on").join(weighings, "animal_id")
                .filter(F.col("weighed_on") <= F.col("traded_on"))
                .groupBy("line_id").agg(F.max(F.struct("weighed_on", "weighing_id", "w")).alias("m")))
    out = lines.join(at_trade, "line_id", "left").select(
        "trade_id", "side", "line_id", "animal_id", "traded_on", F.col("m.weighed_on").alias("weighed_on"),
        F.col("m.w").alias("weight_kg_at_trade"), "current_weight_kg", "line_amount")
    return out.withColumn("price_per_kg", F.when(F.col("weight_kg_at_trade") > 0,
                                                  F.col("line_amount") / F.col("weight_kg_at_trade")))


def trade_weights_job(spark: SparkSession, root: str) -> DataFrame:
    return trade_weights(Ranch.open(spark, root))


TRADE_WEIGHTS_SQL = """
WITH n AS (SELECT trade_id, COUNT(*) AS n FROM trade_lines GROUP BY 1),
l AS (SELECT l.line_id, l.trade_id, l.animal_id, t.side, t.traded_on, CAST(t.amount AS DOUBLE) / n.n AS line_amount,
             CAST(a.weight_kg AS DOUBLE) AS current_weight_kg
      FROM trade_lines l JOIN trades t USING (trade_id) JOIN n USING (trade_id) JOIN animals a ON a.animal_id = l.animal_id),
w AS (SELECT l.line_id, arg_max(w.weighed_on, (w.weighed_on, w.weighing_id)) AS d,
             arg_max(CAST(w.weight_kg AS DOUBLE), (w.weighed_on, w.weighing_id)) AS wk
      FROM l JOIN weighings w ON w.animal_id = l.animal_id AND w.weighed_on <= l.traded_on GROUP BY 1)
SELECT l.trade_id, l.side, l.line_id, l.animal_id, l.traded_on, w.d, w.wk, l.current_weight_kg, l.line_amount,
       CASE WHEN w.wk > 0 THEN l.line_amount / w.wk END
FROM l LEFT JOIN w USING (line_id)
"""
