-- The area peer-mean series rebased to 2013 = 100, rounded half away from zero.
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
q AS (
  SELECT s.*, (s.total * 1000)::HUGEINT * b.n AS v, (b.total * 1000)::HUGEINT * s.n AS d
  FROM pstats s JOIN pstats b ON b.area = s.area AND b.indicator = s.indicator
    AND b.period = 2013 AND b.total <> 0
)
SELECT area, indicator, period, total::DOUBLE / n AS peer_mean,
  CAST(CAST(sign(v) * sign(d) * ((2 * abs(v) * 10000 + abs(d)) // (2 * abs(d)))
            AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS peer_index
FROM q
