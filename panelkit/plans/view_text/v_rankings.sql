-- Competition rank of members per area, period and indicator, best first. A plain sort places
-- missing values: first when lower is better, last when higher is better.
SELECT entity, area, period, indicator, value,
       CASE WHEN higher_is_better IS NOT NULL THEN rank() OVER (
         PARTITION BY area, period, indicator
         ORDER BY higher_is_better = (value IS NULL), CASE WHEN higher_is_better THEN -value ELSE value END) END AS rank
FROM ({members}) JOIN {indicators} USING (indicator)
