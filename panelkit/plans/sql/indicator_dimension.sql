-- The indicator dimension with a cleaned display label and direction text.
SELECT indicator, indicator_name, unit, short_unit, gap_unit, higher_is_better,
       CASE WHEN trim(replace(label, '"', '')) IS NULL OR trim(replace(label, '"', '')) = ''
            THEN indicator_name ELSE trim(replace(label, '"', '')) END AS label,
       CASE WHEN higher_is_better = false THEN 'lower value = better'
            WHEN higher_is_better = true THEN 'higher value = better' END AS direction_text
FROM indicator_specs
