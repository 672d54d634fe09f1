-- The three members per area and indicator that improved most from 2013 to 2024.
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
e AS (
  SELECT entity, area, indicator, max(CASE WHEN period = 2013 THEN value END) AS v0,
         max(CASE WHEN period = 2024 THEN value END) AS v1
  FROM mrows WHERE period IN (2013, 2024) GROUP BY ALL
),
c AS (
  SELECT e.*, i.higher_is_better AS hib,
    sign(num) * sign(den) * ((2 * abs(num) * 1000 + abs(den)) // (2 * abs(den))) AS tenths
  FROM (SELECT e.*, (v1 * 1000)::HUGEINT - (v0 * 1000)::HUGEINT AS num,
               (v0 * 1000)::HUGEINT AS den FROM e
        WHERE v0 IS NOT NULL AND v0 <> 0 AND v1 IS NOT NULL) e
  JOIN indicator_specs i USING (indicator) WHERE i.higher_is_better IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY area, indicator
    ORDER BY CASE WHEN hib THEN tenths ELSE -tenths END DESC, entity) AS position
  FROM c
)
SELECT area, indicator, CAST(position AS INTEGER) AS position, entity,
       tenths::DOUBLE / 10 AS change_percent
FROM r WHERE position <= 3
