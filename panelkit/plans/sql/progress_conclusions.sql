-- On how many indicators each member improved from 2013 to 2024, and on how many it lost ground to its peers.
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
-- Values in thousandths, so that all that follows are whole numbers.
mrows AS (
  SELECT p.entity, m.area, p.period, p.indicator, i.higher_is_better AS hib, CAST(p.value * 1000 AS HUGEINT) AS v
  FROM panel p JOIN members m USING (entity) JOIN indicator_specs i USING (indicator)
),
peers AS (
  SELECT area, period, indicator, CAST(sum(v) AS HUGEINT) AS t, count(v) AS n, max(v) AS hi, min(v) AS lo
  FROM mrows GROUP BY area, period, indicator
),
-- The gap to the peer mean in millionths, rounded half away from zero.
gaps AS (
  SELECT m.*, p.t, p.n, p.hi, p.lo,
         sign(m.v * p.n - p.t) * ((2000 * abs(m.v * p.n - p.t) + p.n) // (2 * p.n)) AS gap
  FROM mrows m JOIN peers p USING (area, period, indicator)
),
moves AS (
  SELECT a.entity, a.area, (b.v - a.v) * CASE WHEN a.hib THEN 1 ELSE -1 END AS own,
         (b.gap - a.gap) * CASE WHEN a.hib THEN 1 ELSE -1 END AS rel
  FROM gaps a JOIN gaps b USING (entity, indicator)
  WHERE a.period = 2013 AND b.period = 2024 AND a.hib IS NOT NULL AND a.v IS NOT NULL AND b.v IS NOT NULL
)
SELECT entity, area, count(*) AS n_compared, count(*) FILTER (own > 0) AS n_improved,
       count(*) FILTER (rel > 0) AS n_gained, count(*) FILTER (rel < 0) AS n_lost,
       count(*) FILTER (own > 0 AND rel < 0) AS n_improved_but_lost
FROM moves GROUP BY entity, area
