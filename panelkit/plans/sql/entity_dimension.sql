-- The entity dimension with NULL flags read as false.
SELECT entity, entity_name, coalesce(is_member, false) AS is_member,
       coalesce(is_aggregate, false) AS is_aggregate, area
FROM geo_units
