-- Compound annual growth rate between the first and last values observed.
WITH ends AS (
  SELECT entity, indicator, min(period) AS first_period, max(period) AS last_period,
         min_by(value, period) AS start_value, max_by(value, period) AS end_value
  FROM ({panel}) WHERE value IS NOT NULL GROUP BY entity, indicator
)
SELECT *, last_period - first_period AS periods,
       CASE WHEN end_value >= 0 THEN round(
         (pow(CAST(end_value AS DOUBLE) / CAST(start_value AS DOUBLE), 1.0D / (last_period - first_period)) - 1) * 100, 2) END AS cagr_percent
FROM ends WHERE last_period > first_period AND start_value > 0
