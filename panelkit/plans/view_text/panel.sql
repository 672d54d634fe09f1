-- One row per entity, period and indicator; copies that differ give a NULL value.
SELECT entity, period, indicator,
       CAST(CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS DECIMAL(12,3)) AS value
FROM {facts}
WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IN (SELECT indicator FROM {indicators})
GROUP BY entity, period, indicator
