-- How each member's observed directional rank moved from 2013 to 2024.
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
r AS (
  SELECT m.*, CASE WHEN i.higher_is_better IS NOT NULL AND m.value IS NOT NULL THEN 1 + (
    SELECT count(*) FROM mrows o WHERE o.area = m.area AND o.period = m.period
      AND o.indicator = m.indicator AND o.value IS NOT NULL
      AND CASE WHEN i.higher_is_better THEN o.value > m.value ELSE o.value < m.value END) END AS rk
  FROM mrows m JOIN indicator_specs i USING (indicator) WHERE m.period IN (2013, 2024)
),
g AS (
  SELECT entity, area, indicator,
         CAST(max(CASE WHEN period = 2013 THEN rk END) AS INTEGER) AS rank_2013,
         CAST(max(CASE WHEN period = 2024 THEN rk END) AS INTEGER) AS rank_2024
  FROM r GROUP BY entity, area, indicator
)
SELECT entity, area, indicator, rank_2013, rank_2024, rank_2013 - rank_2024 AS rank_change
FROM g WHERE rank_2013 IS NOT NULL OR rank_2024 IS NOT NULL
