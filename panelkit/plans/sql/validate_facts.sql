-- Every key problem of the stored facts, one row per key and problem.
WITH g AS (
  SELECT entity, period, indicator, count(*) AS n_rows,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct
  FROM indicator_values GROUP BY entity, period, indicator
),
p AS (
  SELECT g.*, unnest([
    CASE WHEN entity IS NULL OR period IS NULL OR indicator IS NULL THEN 'null_key' END,
    CASE WHEN entity IS NOT NULL AND entity NOT IN (SELECT entity FROM geo_units)
         THEN 'unknown_entity' END,
    CASE WHEN indicator IS NOT NULL AND indicator NOT IN (SELECT indicator FROM indicator_specs)
         THEN 'unknown_indicator' END,
    CASE WHEN n_rows >= 2 AND n_distinct = 1 THEN 'repeated_row' END,
    CASE WHEN n_distinct >= 2 THEN 'conflict' END]) AS problem
  FROM g
)
SELECT entity, period, indicator, problem, n_rows FROM p WHERE problem IS NOT NULL
