-- Per area and indicator: members whose gap to the peer mean closed or widened.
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
g AS (
  SELECT r.entity, r.area, r.indicator, r.period, abs(r.value * s.n - s.total) / s.n AS ag
  FROM mrows r JOIN pstats s USING (area, period, indicator)
  WHERE r.value IS NOT NULL AND r.period IN (2013, 2024)
),
m AS (
  SELECT entity, area, indicator, max(CASE WHEN period = 2013 THEN ag END) AS g0,
         max(CASE WHEN period = 2024 THEN ag END) AS g1
  FROM g GROUP BY ALL
)
SELECT area, indicator, count(*) AS n_compared, count(*) FILTER (WHERE g1 < g0) AS n_closing,
       count(*) FILTER (WHERE g1 > g0) AS n_widening,
       (count(*) FILTER (WHERE g1 < g0))::DOUBLE / count(*) AS share_closing
FROM m WHERE g0 IS NOT NULL AND g1 IS NOT NULL GROUP BY area, indicator
