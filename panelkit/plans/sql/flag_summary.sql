-- Counts of loaded values by flag per indicator and year.
WITH files AS (SELECT DISTINCT file_id, dataset, released_at FROM stat_files),
accepted AS (
  SELECT f.* FROM files f JOIN stat_lines l ON l.file_id = f.file_id AND l.line_no = 0
  WHERE regexp_matches(regexp_replace(l.line, '[\r \t]+$', ''),
    '^[^\t]*\t2013\t2014\t2015\t2016\t2017\t2018\t2019\t2020\t2021\t2022\t2023\t2024$')
),
dl AS (
  SELECT l.file_id, a.dataset, a.released_at, l.line_no,
         regexp_replace(l.line, '\r+$', '') AS text
  FROM stat_lines l JOIN accepted a USING (file_id)
  WHERE l.line_no >= 1
),
dl2 AS (
  SELECT *, string_split(text, chr(9)) AS fields FROM dl
  WHERE text <> '' AND NOT starts_with(text, '#')
),
good AS (
  SELECT file_id, dataset, released_at, line_no, string_split(fields[1], ',') AS kp,
         fields[2:13] AS cells
  FROM dl2 WHERE len(fields) = 13 AND len(string_split(fields[1], ',')) = 4
),
cellrows AS (
  SELECT g.file_id, g.dataset, g.released_at, g.line_no, g.kp[2] AS breakdown,
         g.kp[3] AS unit_code, g.kp[4] AS geo, CAST(2012 + i AS INTEGER) AS period,
         regexp_replace(g.cells[i], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS c
  FROM good g, range(1, 13) t(i)
),
parsed AS (
  SELECT *,
    regexp_matches(c, '^(:( [A-Za-z]+)?)?$') AS is_missing,
    regexp_matches(c, '^-?[0-9]+(\.[0-9]+)?( [A-Za-z]+)?$') AS is_number,
    TRY_CAST(regexp_extract(c, '^(-?[0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12, 3)) AS num
  FROM cellrows
),
cells AS (
  SELECT *,
    CASE WHEN is_missing THEN 'missing' WHEN is_number AND num IS NOT NULL THEN 'ok'
         ELSE 'bad' END AS status,
    CASE WHEN NOT is_missing AND is_number THEN num END AS value,
    CASE WHEN is_missing OR (is_number AND num IS NOT NULL)
         THEN nullif(regexp_extract(c, ' ([A-Za-z]+)$', 1), '') END AS flag
  FROM parsed
),
serving AS (
  SELECT c.*, s.indicator FROM cells c
  JOIN indicator_specs s ON s.dataset = c.dataset AND s.breakdown_code = c.breakdown
                        AND s.unit_code = c.unit_code
  WHERE c.geo IN (SELECT entity FROM geo_units)
),
win AS (
  SELECT indicator, geo, arg_max(file_id, (released_at, file_id, line_no)) AS wf,
         arg_max(line_no, (released_at, file_id, line_no)) AS wl
  FROM serving GROUP BY indicator, geo
),
loaded AS (
  SELECT s.* FROM serving s JOIN win w ON w.indicator = s.indicator AND w.geo = s.geo
   AND s.file_id = w.wf AND s.line_no = w.wl
)
SELECT indicator, period, flag, count(*) AS n_rows, count(value) AS n_values
FROM loaded GROUP BY indicator, period, flag
