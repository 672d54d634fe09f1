-- Each member's value, its area's peer mean and the gap, per period.
WITH rows AS ({members}),
means AS (
  SELECT area, period, indicator,
         try_divide(CAST(sum(value) AS DECIMAL(22,3)), CAST(count(value) AS DECIMAL(20,0))) AS mean
  FROM rows GROUP BY area, period, indicator HAVING count(value) > 0
)
SELECT entity, area, period, indicator, value, CAST(mean AS DOUBLE) AS peer_mean, CAST(value - mean AS DOUBLE) AS gap
FROM rows JOIN means USING (area, period, indicator)
