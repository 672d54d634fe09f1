-- Every series with a usable 2013 base rebased to 100, rounded half away from zero.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
),
base AS (
  SELECT entity, indicator, value AS base_value FROM panel
  WHERE period = 2013 AND value IS NOT NULL AND value <> 0
),
q AS (
  SELECT p.entity, p.indicator, p.period, p.value, b.base_value,
         (p.value * 1000)::HUGEINT AS v, (b.base_value * 1000)::HUGEINT AS d
  FROM panel p JOIN base b USING (entity, indicator)
)
SELECT entity, indicator, period, value, base_value,
       CAST(CAST(sign(v) * sign(d) * ((2 * abs(v) * 10000 + abs(d)) // (2 * abs(d)))
                 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS trend_index
FROM q
