"""Contact tracing through shared feeding events.

Animals sharing a feeding event (same date and lot) are in contact.  One event
is shared by the whole available herd, so expanding events into animal pairs
would be quadratic; instead the search walks the bipartite graph animal ->
event -> animal, one hop per round, touching each edge at most once per hop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.runtime import checkpointed, report_date
from herdbook.sources.tables import Ranch


def exposure_tracing(t: Ranch, disease_id: int = 1, as_of="2024-06-15", days: int = 30, hops: int = 2) -> DataFrame:
    """Animals within ``hops`` contacts of an animal treated for ``disease_id`` in the window."""
    end = dt.date.fromisoformat(str(as_of))
    start = end - dt.timedelta(days=days)
    in_window = F.col("fed_on").between(F.lit(start), F.lit(end))
    edges = checkpointed(t.feedings.filter(in_window).select("animal_id", "fed_on", "lot_id").distinct())
    seeds = (t.treatments.filter((F.col("disease_id") == disease_id)
                                 & F.col("treated_on").between(F.lit(start), F.lit(end)))
             .select("animal_id").distinct())
    reached = checkpointed(seeds.withColumn("hops_away", F.lit(0)))
    frontier = reached
    seen_events = None
    for hop in range(1, hops + 1):
        events = edges.join(frontier.select("animal_id"), "animal_id", "left_semi").select("fed_on", "lot_id").distinct()
        if seen_events is not None:
            events = events.join(seen_events, ["fed_on", "lot_id"], "left_anti")
        events = checkpointed(events)
        seen_events = events if seen_events is None else checkpointed(seen_events.unionByName(events))
        new = (edges.join(events, ["fed_on", "lot_id"], "left_semi").select("animal_id").distinct()
               .join(reached.select("animal_id"), "animal_id", "left_anti")
               .withColumn("hops_away", F.lit(hop)))
        frontier = checkpointed(new)
        reached = checkpointed(reached.unionByName(frontier))
    return reached.select("animal_id", F.col("hops_away").cast("int"))


def exposure_tracing_job(spark: SparkSession, root: str) -> DataFrame:
    return exposure_tracing(Ranch.open(spark, root), as_of=report_date(spark, "2024-06-15"))


EXPOSURE_TRACING_SQL = """
WITH e AS (SELECT DISTINCT animal_id, fed_on, lot_id FROM feedings
           WHERE fed_on BETWEEN DATE '2024-05-16' AND DATE '2024-06-15'),
h0 AS (SELECT DISTINCT animal_id FROM treatments
       WHERE disease_id = 1 AND treated_on BETWEEN DATE '2024-05-16' AND DATE '2024-06-15'),
v1 AS (SELECT DISTINCT fed_on, lot_id FROM e WHERE animal_id IN (SELECT animal_id FROM h0)),
h1 AS (SELECT DISTINCT animal_id FROM e JOIN v1 USING (fed_on, lot_id)
       WHERE animal_id NOT IN (SELECT animal_id FROM h0)),
v2 AS (SELECT DISTINCT fed_on, lot_id FROM e WHERE animal_id IN (SELECT animal_id FROM h1)),
h2 AS (SELECT DISTINCT animal_id FROM e JOIN v2 USING (fed_on, lot_id)
       WHERE animal_id NOT IN (SELECT animal_id FROM h0) AND animal_id NOT IN (SELECT animal_id FROM h1))
SELECT animal_id, 0 FROM h0 UNION ALL SELECT animal_id, 1 FROM h1 UNION ALL SELECT animal_id, 2 FROM h2
"""
