-- Span, row and value counts and inner gaps of each series.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
)
SELECT entity, indicator, min(period) AS first_period, max(period) AS last_period,
       count(*) AS n_rows, count(value) AS n_values,
       CAST(max(period) - min(period) + 1 - count(*) AS INTEGER) AS n_gap_periods
FROM panel GROUP BY entity, indicator
