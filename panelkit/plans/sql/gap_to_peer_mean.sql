-- Each member's value, its area's peer mean and the gap, per period.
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
)
SELECT r.entity, r.area, r.period, r.indicator, r.value,
       s.total::DOUBLE / s.n AS peer_mean,
       (r.value * s.n - s.total)::DOUBLE / s.n AS gap
FROM mrows r JOIN pstats s USING (area, period, indicator)
