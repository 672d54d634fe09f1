-- Value minus the series' previous row, even across gaps.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
)
SELECT entity, indicator, period, value,
       value - lag(value) OVER (PARTITION BY entity, indicator ORDER BY period) AS yoy_change
FROM panel
