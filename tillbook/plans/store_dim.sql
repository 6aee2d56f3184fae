-- The store directory keyed by the retail code without its leading '#'.
SELECT regexp_replace(retail_code, '^#', '') AS store_key, regexp_replace(retail_code, '^#', '') AS branch_code,
       retail_code, name, name AS display_name, city, state, 'BRASIL' AS country, chain, latitude, longitude,
       cluster, store_supervisor, salon_supervisor, area
FROM store_register
