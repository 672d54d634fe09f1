-- One scorecard row per member series: 2024 value, gap, observed rank, index and growth rate.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
),
members AS (
  SELECT entity, area FROM geo_units
  WHERE is_member AND coalesce(NOT is_aggregate, true) AND area IS NOT NULL
),
mrows AS (SELECT p.*, m.area FROM panel p JOIN members m USING (entity)),
pstats AS (
  SELECT area, period, indicator, sum(value) AS total, count(value) AS n
  FROM mrows GROUP BY area, period, indicator HAVING count(value) > 0
),
base AS (
  SELECT entity, area, indicator, max(CASE WHEN period = 2024 THEN value END) AS value_2024
  FROM mrows GROUP BY ALL
),
gap AS (
  SELECT r.entity, r.indicator, (r.value * s.n - s.total)::DOUBLE / s.n AS gap_2024
  FROM mrows r JOIN pstats s USING (area, period, indicator) WHERE r.period = 2024
),
rk AS (
  SELECT m.entity, m.indicator, CASE WHEN i.higher_is_better IS NOT NULL AND m.value IS NOT NULL
    THEN 1 + (SELECT count(*) FROM mrows o WHERE o.area = m.area AND o.period = m.period
      AND o.indicator = m.indicator AND o.value IS NOT NULL
      AND CASE WHEN i.higher_is_better THEN o.value > m.value ELSE o.value < m.value END) END AS r
  FROM mrows m JOIN indicator_specs i USING (indicator) WHERE m.period = 2024
),
idx AS (
  SELECT entity, indicator,
    CAST(CAST(sign(v) * sign(d) * ((2 * abs(v) * 10000 + abs(d)) // (2 * abs(d)))
              AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS index_2024
  FROM (SELECT p.entity, p.indicator, (p.value * 1000)::HUGEINT AS v,
               (b.value * 1000)::HUGEINT AS d
        FROM mrows p JOIN mrows b ON b.entity = p.entity AND b.indicator = p.indicator
         AND b.period = 2013 AND b.value IS NOT NULL AND b.value <> 0
        WHERE p.period = 2024 AND p.value IS NOT NULL)
),
obs AS (SELECT * FROM mrows WHERE value IS NOT NULL),
ends AS (SELECT entity, indicator, min(period) AS fp, max(period) AS lp FROM obs GROUP BY ALL),
cg AS (
  SELECT e.entity, e.indicator,
    CASE WHEN l.value >= 0 THEN round((pow(l.value::DOUBLE / s.value::DOUBLE,
                                          1.0 / (e.lp - e.fp)) - 1) * 100, 2) END AS cagr_percent
  FROM ends e
  JOIN obs s ON s.entity = e.entity AND s.indicator = e.indicator AND s.period = e.fp
  JOIN obs l ON l.entity = e.entity AND l.indicator = e.indicator AND l.period = e.lp
  WHERE e.lp > e.fp AND s.value > 0
)
SELECT b.entity, b.area, b.indicator, b.value_2024, gap.gap_2024,
       CAST(rk.r AS INTEGER) AS rank_2024, idx.index_2024, cg.cagr_percent
FROM base b LEFT JOIN gap USING (entity, indicator) LEFT JOIN rk USING (entity, indicator)
LEFT JOIN idx USING (entity, indicator) LEFT JOIN cg USING (entity, indicator)
