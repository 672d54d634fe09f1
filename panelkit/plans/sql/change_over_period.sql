-- First and last rows of each series and the change between them.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
),
ends AS (
  SELECT entity, indicator, min(period) AS first_period, max(period) AS last_period
  FROM panel GROUP BY entity, indicator
)
SELECT e.entity, e.indicator, e.first_period, e.last_period, s.value AS start_value,
       l.value AS end_value, l.value - s.value AS absolute_change,
       CASE WHEN s.value <> 0 THEN (l.value - s.value)::DOUBLE * 100 / s.value::DOUBLE END
         AS percent_change
FROM ends e
JOIN panel s ON s.entity = e.entity AND s.indicator = e.indicator AND s.period = e.first_period
JOIN panel l ON l.entity = e.entity AND l.indicator = e.indicator AND l.period = e.last_period
