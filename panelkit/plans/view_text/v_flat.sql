-- Facts with the attributes of both dimensions.
SELECT p.entity, e.entity_name, e.is_member, e.is_aggregate, p.period, p.indicator, i.indicator_name, i.unit, p.value
FROM ({panel}) p JOIN {entities} e ON p.entity = e.entity JOIN {indicators} i ON p.indicator = i.indicator
