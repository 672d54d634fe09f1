-- Value minus the value of the series' previous row.
SELECT entity, indicator, period, value,
       CAST(value - lag(value) OVER (PARTITION BY entity, indicator ORDER BY period) AS DECIMAL(13,3)) AS yoy_change
FROM ({panel})
