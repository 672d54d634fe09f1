-- Pooled member mean per area (NULL: all areas), indicator and window of observed years.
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
yearly AS (
  SELECT coalesce(area, '') AS area, grouping(area) AS every, indicator, period, sum(value) AS total, count(value) AS n
  FROM panel JOIN members USING (entity) WHERE value IS NOT NULL
  GROUP BY GROUPING SETS ((area, indicator, period), (indicator, period))
),
windows AS (
  SELECT a.area, a.every, a.indicator, a.period AS start_period, b.period AS end_period
  FROM yearly a JOIN yearly b ON a.area = b.area AND a.every = b.every AND a.indicator = b.indicator AND a.period <= b.period
)
SELECT CASE WHEN w.every = 0 THEN w.area END AS area, w.indicator, start_period, end_period,
       sum(total)::DOUBLE / sum(n) AS peer_mean, sum(n)::BIGINT AS n_values
FROM windows w JOIN yearly y ON w.area = y.area AND w.every = y.every AND w.indicator = y.indicator
  AND y.period BETWEEN start_period AND end_period
GROUP BY w.area, w.every, w.indicator, start_period, end_period
