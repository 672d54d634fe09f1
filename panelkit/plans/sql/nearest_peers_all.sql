-- For every member and indicator, its three nearest fellow members by all-period mean.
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
mm AS (
  SELECT entity, area, indicator, sum(value) AS t, count(value) AS n
  FROM mrows GROUP BY ALL HAVING count(value) > 0
),
pairs AS (
  SELECT a.entity, a.indicator, b.entity AS peer, abs(a.t * b.n - b.t * a.n) AS dnum,
         a.n * b.n AS dden
  FROM mm a JOIN mm b ON a.area = b.area AND a.indicator = b.indicator AND a.entity <> b.entity
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity, indicator
    ORDER BY dnum::DOUBLE / dden, peer) AS position FROM pairs
)
SELECT entity, indicator, CAST(position AS INTEGER) AS position, peer, dnum::DOUBLE / dden AS distance
FROM r WHERE position <= 3
