-- Mean value per entity and indicator over all periods.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
)
SELECT entity, indicator, sum(value)::DOUBLE / nullif(count(value), 0) AS mean_value,
       count(value) AS n_values, count(*) AS n_rows
FROM panel GROUP BY entity, indicator
