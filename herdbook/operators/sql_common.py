"""SQL fragments shared by the reference SQL of several operators.

The reference SQL states, in DuckDB's dialect over the raw tables, what an
operator returns; tests compare each operator with it.
"""

# Treatment cost: dose amount (text before the first blank, plain decimal) times
# price over content, summed over the medicine's packs with content not 0.
TREATMENT_COST_CTE = r"""
dosed AS (
  SELECT t.*,
         CASE WHEN regexp_full_match(split_part(t.dose, ' ', 1), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(split_part(t.dose, ' ', 1) AS DOUBLE) END AS dose_amount
  FROM treatments t
),
pack_cost AS (
  SELECT d.treatment_id,
         COUNT(p.pack_id) AS packs,
         SUM(d.dose_amount * CAST(p.price AS DOUBLE) / CAST(p.content AS DOUBLE))
           FILTER (WHERE p.content <> 0) AS pack_sum,
         COUNT(*) FILTER (WHERE p.content <> 0) AS usable
  FROM dosed d LEFT JOIN medicine_packs p ON p.medicine_id = d.medicine_id
  GROUP BY d.treatment_id
),
treatment_cost AS (
  SELECT d.*, pc.packs,
         CASE WHEN d.dose_amount IS NULL OR pc.usable = 0 THEN NULL ELSE pc.pack_sum END AS cost
  FROM dosed d JOIN pack_cost pc USING (treatment_id)
)
"""

DISTINCT_FEEDINGS_CTE = """
fd AS (SELECT DISTINCT ON (feeding_id) * FROM feedings ORDER BY feeding_id)
"""

MONTHS_CTE = "months AS (SELECT CAST(m AS INTEGER) AS month FROM range(1, 13) r(m))"
