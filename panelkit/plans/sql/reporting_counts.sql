-- How many members of each area report each indicator in each year.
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
sizes AS (SELECT area, count(*) AS n_members FROM members GROUP BY area)
SELECT area, indicator, period, n_members, count(*) AS n_rows, count(value) AS n_values,
       count(value)::DOUBLE / n_members AS coverage
FROM mrows JOIN sizes USING (area)
GROUP BY area, indicator, period, n_members
