-- First and last row of each series and the change between them.
WITH ends AS (
  SELECT entity, indicator, min(period) AS first_period, max(period) AS last_period,
         min_by(value, period) AS start_value, max_by(value, period) AS end_value
  FROM ({panel}) GROUP BY entity, indicator
)
SELECT *, CAST(end_value - start_value AS DECIMAL(13,3)) AS absolute_change,
       CASE WHEN start_value <> 0 THEN CAST(try_divide((end_value - start_value) * 100, start_value) AS DOUBLE) END AS percent_change
FROM ends
