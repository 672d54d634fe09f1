-- Yearly distance between each request's focus and the best peer value.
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
reqs AS (
  SELECT r.request_id, r.focus, g.area,
         coalesce(r.start_period, 2013) AS s, coalesce(r.end_period, 2024) AS e,
         r.indicator AS req_ind, coalesce(r.top_k, 3) AS top_k,
         r.focus IN (SELECT entity FROM members) AS focus_is_member
  FROM report_requests r JOIN geo_units g ON g.entity = r.focus AND g.area IS NOT NULL
  WHERE coalesce(r.start_period, 2013) <= coalesce(r.end_period, 2024)
),
prow AS (
  SELECT q.request_id, m.entity, m.indicator, m.period, m.value
  FROM reqs q JOIN mrows m ON m.area = q.area AND m.period BETWEEN q.s AND q.e
   AND (q.req_ind IS NULL OR m.indicator = q.req_ind)
),
frow AS (
  SELECT q.request_id, p.entity, p.indicator, p.period, p.value
  FROM reqs q JOIN panel p ON p.entity = q.focus AND p.period BETWEEN q.s AND q.e
   AND (q.req_ind IS NULL OR p.indicator = q.req_ind)
),
both_rows AS (
  SELECT request_id, indicator, period, value AS focus_value, NULL AS peer_value FROM frow
  UNION ALL SELECT request_id, indicator, period, NULL, value FROM prow
),
years AS (
  SELECT request_id, indicator, period, max(focus_value) AS focus_value,
         CASE WHEN any_value(i.higher_is_better) THEN max(peer_value) ELSE min(peer_value) END AS leader_value
  FROM both_rows JOIN indicator_specs i USING (indicator)
  WHERE i.higher_is_better IS NOT NULL GROUP BY ALL
)
SELECT *, abs(focus_value - leader_value) AS distance_to_leader FROM years
