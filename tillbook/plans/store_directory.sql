-- Register rows for reports with a constant country.
SELECT retail_code, name, name AS display_name, city, state, 'BRASIL' AS country, chain, latitude, longitude,
       cluster, store_supervisor, salon_supervisor, area
FROM store_register
