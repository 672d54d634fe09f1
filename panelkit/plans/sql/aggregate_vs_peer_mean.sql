-- The published aggregate minus the unweighted member mean.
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
aggs AS (SELECT entity AS aggregate, area FROM geo_units WHERE is_aggregate AND area IS NOT NULL)
SELECT a.area, a.aggregate, ap.period, ap.indicator, ap.value AS aggregate_value,
       s.total::DOUBLE / s.n AS peer_mean,
       (ap.value * s.n - s.total)::DOUBLE / s.n AS difference
FROM aggs a JOIN panel ap ON ap.entity = a.aggregate
JOIN pstats s ON s.area = a.area AND s.period = ap.period AND s.indicator = ap.indicator
