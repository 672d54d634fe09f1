-- Distance of each member's value from the best member value of its area.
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
  SELECT m.*, i.higher_is_better AS hib FROM mrows m JOIN indicator_specs i USING (indicator)
  WHERE i.higher_is_better IS NOT NULL AND m.value IS NOT NULL
),
b AS (
  SELECT area, period, indicator, CASE WHEN any_value(hib) THEN max(value) ELSE min(value) END
    AS leader_value
  FROM r GROUP BY area, period, indicator
)
SELECT r.entity, r.area, r.period, r.indicator, r.value, b.leader_value,
       abs(r.value - b.leader_value) AS distance_to_leader
FROM r JOIN b USING (area, period, indicator)
