-- Every series with a usable value in 2013, as a percentage of it. Whole numbers keep the
-- rounding exact: half away from zero, to two decimals.
WITH based AS (
  SELECT *, max(CASE WHEN period = 2013 THEN value END) OVER (PARTITION BY entity, indicator) AS base_value
  FROM ({panel})
)
SELECT entity, indicator, period, value, base_value,
       CAST(CASE WHEN (value < 0) = (base_value < 0) THEN 1 ELSE -1 END
         * ((abs(value) * 20000 + abs(base_value)) div (2 * abs(base_value))) / 100BD AS DECIMAL(18,2)) AS trend_index
FROM based WHERE base_value <> 0
