-- Each member's value minus its area's published aggregate value.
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
aggs AS (SELECT entity AS aggregate, area FROM geo_units WHERE is_aggregate AND area IS NOT NULL)
SELECT r.entity, a.aggregate, r.period, r.indicator, r.value AS focus_value,
       ap.value AS aggregate_value, r.value - ap.value AS gap
FROM mrows r JOIN aggs a USING (area)
JOIN panel ap ON ap.entity = a.aggregate AND ap.period = r.period AND ap.indicator = r.indicator
