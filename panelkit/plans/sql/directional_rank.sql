-- Competition rank of members per cross-section, missing values placed as a plain sort puts them.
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
  SELECT m.*, i.higher_is_better AS hib,
    (SELECT count(*) FROM mrows o
     WHERE o.area = m.area AND o.period = m.period AND o.indicator = m.indicator
       AND CASE WHEN i.higher_is_better
                THEN (o.value IS NOT NULL AND (m.value IS NULL OR o.value > m.value))
                ELSE (m.value IS NOT NULL AND (o.value IS NULL OR o.value < m.value)) END)
      AS better
  FROM mrows m JOIN indicator_specs i USING (indicator)
)
SELECT entity, area, period, indicator, value,
       CAST(CASE WHEN hib IS NOT NULL THEN better + 1 END AS INTEGER) AS rank
FROM r
