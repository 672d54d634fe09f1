-- Members ranked within their area by growth rate, best first by direction.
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
obs AS (SELECT * FROM panel WHERE value IS NOT NULL),
ends AS (
  SELECT entity, indicator, min(period) AS fp, max(period) AS lp FROM obs GROUP BY ALL
),
e AS (
  SELECT e.*, s.value AS sv, l.value AS ev, lp - fp AS periods FROM ends e
  JOIN obs s ON s.entity = e.entity AND s.indicator = e.indicator AND s.period = e.fp
  JOIN obs l ON l.entity = e.entity AND l.indicator = e.indicator AND l.period = e.lp
),
c AS (
  SELECT e.entity, e.indicator, m.area, i.higher_is_better AS hib,
    CASE WHEN ev >= 0 THEN round((pow(ev::DOUBLE / sv::DOUBLE, 1.0 / periods) - 1) * 100, 2) END
      AS cagr_percent
  FROM e JOIN members m USING (entity) JOIN indicator_specs i USING (indicator)
  WHERE periods > 0 AND sv > 0 AND i.higher_is_better IS NOT NULL
)
SELECT area, indicator, entity, cagr_percent,
  CAST(rank() OVER (PARTITION BY area, indicator
       ORDER BY CASE WHEN hib THEN -cagr_percent ELSE cagr_percent END) AS INTEGER) AS rank
FROM c WHERE cagr_percent IS NOT NULL
