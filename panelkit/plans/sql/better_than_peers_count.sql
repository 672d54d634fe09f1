-- Per member and year: indicators where it beats or trails its peer mean.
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
  SELECT r.entity, r.area, r.period, i.higher_is_better AS hib,
         sign(r.value * s.n - s.total) AS sg
  FROM mrows r JOIN pstats s USING (area, period, indicator)
  JOIN indicator_specs i USING (indicator)
  WHERE i.higher_is_better IS NOT NULL AND r.value IS NOT NULL
)
SELECT entity, area, period, count(*) AS n_compared,
  count(*) FILTER (WHERE (hib AND sg > 0) OR (NOT hib AND sg < 0)) AS n_better,
  count(*) FILTER (WHERE (hib AND sg < 0) OR (NOT hib AND sg > 0)) AS n_worse
FROM g GROUP BY entity, area, period
