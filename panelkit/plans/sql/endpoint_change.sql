-- Percent change from start to end for the focus and the peer mean, rounded half away from zero.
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
pins AS (
  SELECT su.request_id, su.indicator,
    (SELECT value FROM frow f WHERE f.request_id = su.request_id AND f.indicator = su.indicator
       AND f.period = q.s) AS focus_start,
    (SELECT value FROM frow f WHERE f.request_id = su.request_id AND f.indicator = su.indicator
       AND f.period = q.e) AS focus_end,
    (SELECT sum(value) FROM prow p WHERE p.request_id = su.request_id
       AND p.indicator = su.indicator AND p.period = q.s) AS ts,
    (SELECT count(value) FROM prow p WHERE p.request_id = su.request_id
       AND p.indicator = su.indicator AND p.period = q.s) AS ns,
    (SELECT sum(value) FROM prow p WHERE p.request_id = su.request_id
       AND p.indicator = su.indicator AND p.period = q.e) AS te,
    (SELECT count(value) FROM prow p WHERE p.request_id = su.request_id
       AND p.indicator = su.indicator AND p.period = q.e) AS ne
  FROM summ su JOIN reqs q USING (request_id)
),
chg AS (
  SELECT pins.*,
    CASE WHEN focus_start IS NULL OR focus_start = 0 THEN 0.0
         WHEN focus_end IS NULL THEN NULL
         ELSE (sign(fe1 - fs1) * sign(fs1) * ((2 * abs(fe1 - fs1) * 1000 + abs(fs1)) // (2 * abs(fs1))))::DOUBLE / 10
    END AS focus_change,
    CASE WHEN ns = 0 OR ts = 0 THEN 0.0
         WHEN ne = 0 THEN NULL
         ELSE (sign(pnum) * sign(pden) * ((2 * abs(pnum) * 1000 + abs(pden)) // (2 * abs(pden))))::DOUBLE / 10
    END AS peer_change
  FROM (SELECT pins.*, (focus_start * 1000)::HUGEINT AS fs1, (focus_end * 1000)::HUGEINT AS fe1,
               (te * 1000)::HUGEINT * ns - (ts * 1000)::HUGEINT * ne AS pnum,
               (ts * 1000)::HUGEINT * ne AS pden
        FROM pins) pins
)
SELECT request_id, indicator, focus_change, peer_change FROM chg
