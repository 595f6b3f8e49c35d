"""Which animals were on the ranch on which day, and what follows from it.

An animal's stay is one row.  Days are counted from where stays begin and end,
and what it costs is the difference of two running totals over the calendar, so
no row is made per animal and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdbook.functions.costs import distinct_shares
from herdbook.operators.sql_common import DISTINCT_FEEDINGS_CTE
from herdbook.schema import AVAILABLE, DEAD
from herdbook.sources.tables import Ranch


def _so_far(value: Column) -> Column:
    """Running sum by day.  There is one row per calendar day or month: a window without partition is fine."""
    return F.sum(value).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))


def stays(t: Ranch) -> DataFrame:
    """Per animal: first_day, last_day (NULL while present), bought_on and sold_on.

    An animal stays from its first purchase or else its birth.  It leaves the day
    before its latest sale; deaths have no date, so the latest record of a dead
    animal stands for it.  A last day before the first means it was never there.
    """
    dates = (t.trade_lines.join(t.trades.select("trade_id", "side", "traded_on"), "trade_id").groupBy("animal_id")
             .agg(F.min(F.when(F.col("side") == "purchase", F.col("traded_on"))).alias("bought_on"),
                  F.max(F.when(F.col("side") == "sale", F.col("traded_on"))).alias("sold_on")))
    weighed = t.weighings.groupBy("animal_id").agg(F.max("weighed_on").alias("weighed_on"))
    treated = t.treatments.groupBy("animal_id").agg(F.max("treated_on").alias("treated_on"))
    first = F.coalesce("bought_on", "born_on")
    last = F.when(F.col("status_id") != AVAILABLE, F.coalesce(F.date_sub("sold_on", 1), F.greatest(first, "weighed_on", "treated_on")))
    joined = t.animals.select("animal_id", "born_on", "status_id").join(dates, "animal_id", "left").join(weighed, "animal_id", "left")
    return joined.join(treated, "animal_id", "left").select("animal_id", first.alias("first_day"), last.alias("last_day"), "bought_on",
                                                            F.when(F.col("status_id") != AVAILABLE, F.col("sold_on")).alias("sold_on"))


def _was_there() -> Column:
    return F.col("last_day").isNull() | (F.col("last_day") >= F.col("first_day"))


def feed_cost_by_presence(t: Ranch) -> DataFrame:
    """Each day's feed split evenly over the animals present that day, against what was recorded per animal."""
    shares = distinct_shares(t.feedings, "fed_on", "animal_id", "quantity_kg", "cost", known_distinct=t.distinct)
    total = lambda c: F.sum(F.col(c).cast("double"))
    fed = shares.groupBy(F.col("fed_on").alias("day")).agg(total("quantity_kg").alias("kg"), total("cost").alias("cost"))
    own = shares.groupBy("animal_id").agg(total("cost").alias("recorded_cost"))
    there = stays(t)
    moves = (there.filter(_was_there())
             .select(F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
                                       F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")))).alias("m"))
             .filter("m.day IS NOT NULL").groupBy("m.day").agg(F.sum("m.change").alias("change")))
    heads = _so_far(F.coalesce("change", F.lit(0)))
    daily = moves.join(fed, "day", "full").select("day", "kg", "cost", heads.alias("heads"))
    # Every day on which a stay begins, or that follows one's end, has a row: running totals need no search.
    daily = daily.select("day", *[F.coalesce(F.when(F.col("heads") > 0, F.col(c) / F.col("heads")), F.lit(0.0)).alias(c) for c in ("kg", "cost")])
    so_far = daily.select("day", *[_so_far(F.col(c)).alias(c) for c in ("kg", "cost")], *[F.col(c).alias(f"{c}_today") for c in ("kg", "cost")])
    before = so_far.select("day", (F.col("kg") - F.col("kg_today")).alias("kg"), (F.col("cost") - F.col("cost_today")).alias("cost"))
    at = lambda side: before.select(F.col("day").alias(f"{side}_at"), F.col("kg").alias(f"{side}_kg"), F.col("cost").alias(f"{side}_cost"))
    end = so_far.agg(F.max(F.struct("day", "kg", "cost")).alias("end")).select("end.kg", "end.cost").toDF("all_kg", "all_cost")
    spans = (there.withColumn("after", F.date_add("last_day", 1)).join(at("from"), F.col("first_day") == F.col("from_at"), "left")
             .join(at("to"), F.col("after") == F.col("to_at"), "left").join(F.broadcast(end)))
    charged = lambda c: F.when(_was_there(), F.coalesce(F.when(F.col("last_day").isNull(), F.col(f"all_{c}")).otherwise(F.col(f"to_{c}")) - F.col(f"from_{c}"),
                                                        F.lit(0.0))).otherwise(0.0)
    return spans.join(own, "animal_id", "left").select("animal_id", "first_day", "last_day", charged("kg").alias("feed_kg"), charged("cost").alias("feed_cost"),
                                                       F.coalesce("recorded_cost", F.lit(0.0)).alias("recorded_cost"))


def herd_movement_book(t: Ranch) -> DataFrame:
    """Per calendar month: opening head count, born, bought, sold, lost and closing head count."""
    month = lambda day: F.trunc(day, "month")
    kind = lambda name, day: F.struct(month(day).alias("day"), F.lit(name).alias("kind"))
    entered = F.when(F.col("bought_on").isNotNull(), kind("bought", "first_day")).otherwise(kind("born", "first_day"))
    left = F.when(F.col("last_day").isNotNull(), F.when(F.col("sold_on").isNotNull(), kind("sold", "sold_on")).otherwise(kind("lost", "last_day")))
    moves = stays(t).filter(_was_there()).select(F.explode(F.array(entered, left)).alias("m")).filter("m IS NOT NULL").select("m.*")
    kinds = ("born", "bought", "sold", "lost")
    counts = moves.groupBy("day").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    months = counts.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("day"))
    book = months.join(counts, "day", "left").select("day", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds])
    net = F.col("born") + F.col("bought") - F.col("sold") - F.col("lost")
    return book.withColumn("closing", _so_far(net)).select(
        F.year("day").alias("year"), F.month("day").alias("month"), (F.col("closing") - net).alias("opening"), *kinds, "closing")


def treatment_outcomes(t: Ranch, gap: int = 14, relapse: int = 60) -> DataFrame:
    """Per disease and first medicine: cases, their treatments, relapses and deaths.

    Treatments of one animal and disease at most ``gap`` days apart are one case;
    it relapsed if the next one starts within ``relapse`` days.
    """
    ill = Window.partitionBy("animal_id", "disease_id").orderBy("treated_on", "treatment_id")
    fresh = F.coalesce(F.date_diff("treated_on", F.lag("treated_on").over(ill)) > gap, F.lit(True))
    cases = (t.treatments.select("animal_id", "disease_id", "treated_on", "treatment_id", "medicine_id", fresh.cast("int").alias("fresh"))
             .withColumn("case", F.sum("fresh").over(ill)).groupBy("animal_id", "disease_id", "case")
             .agg(F.min(F.struct("treated_on", "treatment_id", "medicine_id")).alias("first"), F.max("treated_on").alias("last"), F.count(F.lit(1)).alias("n")))
    following = F.lead("first.treated_on").over(Window.partitionBy("animal_id", "disease_id").orderBy("case"))
    dead = (t.animals.filter(F.col("status_id") == DEAD).select("animal_id")
            .join(t.treatments.groupBy("animal_id").agg(F.max("treated_on").alias("final")), "animal_id"))
    return (cases.withColumn("next", following).join(dead, "animal_id", "left").groupBy("disease_id", F.col("first.medicine_id").alias("medicine_id"))
            .agg(F.count(F.lit(1)).alias("cases"), F.sum("n").alias("treatments"),
                 F.count_if(F.date_diff("next", "last") <= relapse).alias("relapsed"), F.count_if(F.col("final") <= F.col("last")).alias("died")))


# ------------------------------------------------------------------ jobs

def feed_cost_by_presence_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_cost_by_presence(Ranch.open(spark, root))


def herd_movement_book_job(spark: SparkSession, root: str) -> DataFrame:
    return herd_movement_book(Ranch.open(spark, root))


def treatment_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return treatment_outcomes(Ranch.open(spark, root))


# ------------------------------------------------------------ reference SQL

_STAYS_CTE = """
d AS (SELECT animal_id, MIN(traded_on) FILTER (WHERE side = 'purchase') AS b, MAX(traded_on) FILTER (WHERE side = 'sale') AS s
      FROM trade_lines JOIN trades USING (trade_id) GROUP BY 1),
r AS (SELECT animal_id, MAX(day) AS r FROM (SELECT animal_id, weighed_on AS day FROM weighings UNION ALL SELECT animal_id, treated_on FROM treatments) GROUP BY 1),
stay AS (SELECT animal_id, COALESCE(b, born_on) AS f, b, CASE WHEN status_id <> 1 THEN s END AS s,
                CASE WHEN status_id = 1 THEN NULL WHEN s IS NOT NULL THEN s - 1 ELSE GREATEST(COALESCE(b, born_on), r) END AS l
         FROM animals LEFT JOIN d USING (animal_id) LEFT JOIN r USING (animal_id))
"""

FEED_COST_BY_PRESENCE_SQL = f"""
WITH {DISTINCT_FEEDINGS_CTE}, {_STAYS_CTE},
f AS (SELECT fed_on, SUM(CAST(quantity_kg AS DOUBLE)) AS kg, SUM(CAST(cost AS DOUBLE)) AS cost FROM fd GROUP BY 1),
p AS (SELECT fed_on, ANY_VALUE(kg) / COUNT(*) AS kg, ANY_VALUE(f.cost) / COUNT(*) AS cost
      FROM f JOIN stay ON fed_on >= stay.f AND (l IS NULL OR fed_on <= l) GROUP BY 1)
SELECT animal_id, f, l, COALESCE((SELECT SUM(kg) FROM p WHERE fed_on >= f AND (l IS NULL OR fed_on <= l)), 0),
       COALESCE((SELECT SUM(cost) FROM p WHERE fed_on >= f AND (l IS NULL OR fed_on <= l)), 0),
       COALESCE((SELECT SUM(CAST(cost AS DOUBLE)) FROM fd WHERE fd.animal_id = stay.animal_id), 0)
FROM stay
"""

HERD_MOVEMENT_BOOK_SQL = f"""
WITH {_STAYS_CTE},
m AS (SELECT date_trunc('month', f) AS day, CASE WHEN b IS NULL THEN 'born' ELSE 'bought' END AS kind FROM stay WHERE l IS NULL OR l >= f
      UNION ALL
      SELECT date_trunc('month', COALESCE(s, l)), CASE WHEN s IS NULL THEN 'lost' ELSE 'sold' END FROM stay WHERE l >= f),
c AS (SELECT g.day, COUNT(*) FILTER (WHERE kind = 'born') AS born, COUNT(*) FILTER (WHERE kind = 'bought') AS bought,
             COUNT(*) FILTER (WHERE kind = 'sold') AS sold, COUNT(*) FILTER (WHERE kind = 'lost') AS lost
      FROM (SELECT UNNEST(generate_series(CAST(MIN(day) AS TIMESTAMP), CAST(MAX(day) AS TIMESTAMP), INTERVAL 1 MONTH)) AS day FROM m) g
      LEFT JOIN m ON m.day = g.day GROUP BY 1),
n AS (SELECT *, CAST(SUM(born + bought - sold - lost) OVER (ORDER BY day) AS BIGINT) AS closing FROM c)
SELECT CAST(year(day) AS INTEGER), CAST(month(day) AS INTEGER), closing - born - bought + sold + lost, born, bought, sold, lost, closing FROM n
"""

TREATMENT_OUTCOMES_SQL = """
WITH a AS (SELECT *, COALESCE(treated_on - LAG(treated_on) OVER w > 14, TRUE) AS fresh FROM treatments
           WINDOW w AS (PARTITION BY animal_id, disease_id ORDER BY treated_on, treatment_id)),
b AS (SELECT *, SUM(CAST(fresh AS INT)) OVER (PARTITION BY animal_id, disease_id ORDER BY treated_on, treatment_id) AS c FROM a),
k AS (SELECT animal_id, disease_id, c, ARG_MIN(medicine_id, (treated_on, treatment_id)) AS medicine_id, MIN(treated_on) AS f, MAX(treated_on) AS l, COUNT(*) AS n
      FROM b GROUP BY 1, 2, 3),
x AS (SELECT *, LEAD(f) OVER (PARTITION BY animal_id, disease_id ORDER BY c) AS following FROM k)
SELECT disease_id, medicine_id, COUNT(*), CAST(SUM(n) AS BIGINT), COUNT(*) FILTER (WHERE following - l <= 60),
       COUNT(*) FILTER (WHERE animal_id IN (SELECT animal_id FROM animals WHERE status_id = 3)
                        AND NOT EXISTS (SELECT 1 FROM treatments t WHERE t.animal_id = x.animal_id AND t.treated_on > x.l))
FROM x GROUP BY 1, 2
"""
