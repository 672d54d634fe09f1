-- Each member's dense rank and sort key of every year, and the year's three leaders.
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
  SELECT m.*, CAST(CASE WHEN i.higher_is_better THEN value WHEN NOT i.higher_is_better THEN -value END
                   AS DECIMAL(12, 3)) AS sort_key
  FROM mrows m JOIN indicator_specs i USING (indicator)
),
places AS (
  SELECT entity, period, indicator, row_number() OVER (
           PARTITION BY area, indicator, period ORDER BY sort_key DESC, entity) AS place
  FROM r WHERE sort_key IS NOT NULL
)
SELECT r.area, r.indicator, r.period, r.entity, r.value,
       CASE WHEN r.value IS NOT NULL THEN
         (SELECT count(DISTINCT o.value) + 1 FROM r o WHERE o.area = r.area AND o.indicator = r.indicator
            AND o.period = r.period AND o.value < r.value) END AS dense_rank,
       r.sort_key, p.place AS leader_position
FROM r LEFT JOIN places p ON p.entity = r.entity AND p.period = r.period AND p.indicator = r.indicator
                         AND p.place <= 3
