-- Areas ranked by their published aggregate value per period and indicator.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
),
aggs AS (SELECT entity AS aggregate, area FROM geo_units WHERE is_aggregate AND area IS NOT NULL),
r AS (
  SELECT a.area, a.aggregate, p.period, p.indicator, p.value, i.higher_is_better AS hib
  FROM aggs a JOIN panel p ON p.entity = a.aggregate JOIN indicator_specs i USING (indicator)
  WHERE i.higher_is_better IS NOT NULL AND p.value IS NOT NULL
)
SELECT area, aggregate, period, indicator, value,
  CAST(rank() OVER (PARTITION BY period, indicator
                    ORDER BY CASE WHEN hib THEN -value ELSE value END) AS INTEGER) AS rank
FROM r
