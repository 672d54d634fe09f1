-- The three best members per area and indicator by all-period mean.
WITH panel AS (
  SELECT entity, period, indicator,
         CASE WHEN min(value) = max(value) AND count(value) = count(*) THEN min(value) END AS value
  FROM indicator_values
  WHERE entity IS NOT NULL AND period IS NOT NULL AND indicator IS NOT NULL
    AND indicator IN (SELECT indicator FROM indicator_specs)
  GROUP BY entity, period, indicator
),
members AS (
  SELECT entity, area FROM geo_units
  WHERE is_member AND coalesce(NOT is_aggregate, true) AND area IS NOT NULL
),
mrows AS (SELECT p.*, m.area FROM panel p JOIN members m USING (entity)),
mmeans AS (
  SELECT entity, area, indicator, sum(value) AS total, count(value) AS n,
         sum(value)::DOUBLE / nullif(count(value), 0) AS mean_value
  FROM mrows GROUP BY entity, area, indicator
),
s AS (
  SELECT mm.*, i.higher_is_better AS hib,
         CASE WHEN i.higher_is_better THEN mean_value ELSE -mean_value END AS sort_key
  FROM mmeans mm JOIN indicator_specs i USING (indicator)
  WHERE i.higher_is_better IS NOT NULL AND mm.n > 0
),
r AS (
  SELECT a.*, 1 + (SELECT count(*) FROM s b WHERE b.area = a.area AND b.indicator = a.indicator
      AND (CASE WHEN a.hib THEN b.total * a.n > a.total * b.n ELSE b.total * a.n < a.total * b.n END
           OR (b.total * a.n = a.total * b.n AND b.entity < a.entity))) AS position
  FROM s a
)
SELECT area, indicator, CAST(position AS INTEGER) AS position, entity, mean_value, sort_key
FROM r WHERE position <= 3
