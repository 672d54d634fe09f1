-- Dense member ranking with a missing mean counted as zero.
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
mmeans AS (
  SELECT entity, area, indicator, sum(value) AS total, count(value) AS n,
         sum(value)::DOUBLE / nullif(count(value), 0) AS mean_value
  FROM mrows GROUP BY entity, area, indicator
),
grid AS (
  SELECT r.area, r.indicator, m.entity
  FROM (SELECT DISTINCT area, indicator FROM mmeans) r JOIN members m USING (area)
),
g AS (
  SELECT grid.*, CASE WHEN mm.n > 0 THEN mm.total ELSE 0 END AS total,
         CASE WHEN mm.n > 0 THEN mm.n ELSE 1 END AS n
  FROM grid LEFT JOIN mmeans mm USING (entity, area, indicator)
)
SELECT a.area, a.indicator, a.entity, a.total::DOUBLE / a.n AS mean_value,
  CAST(1 + (SELECT count(DISTINCT b.total::DOUBLE / b.n) FROM g b
            WHERE b.area = a.area AND b.indicator = a.indicator
              AND b.total * a.n < a.total * b.n) AS INTEGER) AS dense_rank
FROM g a
