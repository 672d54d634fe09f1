-- Compound annual growth rate between the first and last observed values.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
),
e AS (
  SELECT entity, indicator, min(period) AS first_period, max(period) AS last_period,
         arg_min(value, period) AS start_value, arg_max(value, period) AS end_value,
         CAST(max(period) - min(period) AS INTEGER) AS periods
  FROM panel WHERE value IS NOT NULL
  GROUP BY entity, indicator
)
SELECT entity, indicator, first_period, last_period, start_value, end_value, periods,
  CASE WHEN end_value >= 0 THEN round((pow(end_value::DOUBLE / start_value::DOUBLE,
                                            1.0 / periods) - 1) * 100, 2) END AS cagr_percent
FROM e WHERE periods > 0 AND start_value > 0
