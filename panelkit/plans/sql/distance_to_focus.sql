-- Each peer's and the focus's window mean, its distance from the focus's mean and similarity.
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
sel AS (
  SELECT DISTINCT request_id, indicator FROM (
    SELECT request_id, indicator FROM prow UNION ALL SELECT request_id, indicator FROM frow)
),
fm AS (SELECT request_id, indicator, sum(value) AS ft, count(value) AS fn FROM frow GROUP BY ALL),
pm AS (SELECT request_id, indicator, sum(value) AS pt, count(value) AS pn FROM prow GROUP BY ALL),
summ AS (
  SELECT sel.*, coalesce(ft, 0) AS ft, coalesce(fn, 0) AS fn, coalesce(pt, 0) AS pt,
         coalesce(pn, 0) AS pn,
         CASE WHEN fn > 0 THEN ft::DOUBLE / fn END AS focus_mean,
         CASE WHEN pn > 0 THEN pt::DOUBLE / pn END AS peer_mean,
         CASE WHEN fn > 0 AND pn > 0 THEN (ft * pn - pt * fn)::DOUBLE / (fn * pn) END AS gap
  FROM sel LEFT JOIN fm USING (request_id, indicator) LEFT JOIN pm USING (request_id, indicator)
),
emeans AS (
  SELECT request_id, indicator, entity, sum(value) AS t, count(value) AS n
  FROM (SELECT * FROM prow UNION ALL
        SELECT f.* FROM frow f JOIN reqs q USING (request_id) WHERE NOT q.focus_is_member)
  GROUP BY ALL
),
grid AS (
  SELECT s.request_id, s.indicator, m.entity, true AS is_peer
  FROM sel s JOIN reqs q USING (request_id) JOIN members m ON m.area = q.area
  UNION ALL
  SELECT s.request_id, s.indicator, q.focus, false
  FROM sel s JOIN reqs q USING (request_id) WHERE NOT q.focus_is_member
),
eg AS (
  SELECT g.*, q.focus, q.top_k, g.entity = q.focus AS is_focus, coalesce(e.t, 0) AS t,
         coalesce(e.n, 0) AS n, CASE WHEN e.n > 0 THEN e.t::DOUBLE / e.n END AS entity_mean,
         su.ft, su.fn
  FROM grid g JOIN reqs q USING (request_id)
  LEFT JOIN emeans e USING (request_id, indicator, entity)
  JOIN summ su USING (request_id, indicator)
)
SELECT request_id, indicator, entity, entity_mean,
  CASE WHEN n > 0 AND fn > 0 THEN abs(t * fn - ft * n)::DOUBLE / (n * fn) END AS distance,
  CASE WHEN n > 0 AND fn > 0 THEN -(abs(t * fn - ft * n)::DOUBLE / (n * fn)) END AS similarity
FROM eg
