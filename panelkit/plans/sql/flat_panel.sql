-- Facts with both dimensions' attributes, known codes only.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
)
SELECT p.entity, g.entity_name, g.is_member, g.is_aggregate, p.period, p.indicator,
       i.indicator_name, i.unit, p.value
FROM panel p JOIN geo_units g USING (entity) JOIN indicator_specs i USING (indicator)
