-- Panel rows of the members of every area.
SELECT p.*, e.area
FROM ({panel}) p JOIN {entities} e ON p.entity = e.entity
WHERE e.is_member AND NOT coalesce(e.is_aggregate, false) AND e.area IS NOT NULL
