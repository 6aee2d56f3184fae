-- Each salon store code of the export with the retail code of the register row it belongs to.
WITH seen AS (SELECT DISTINCT store_code FROM service_tickets),
walk AS (
    SELECT regexp_replace(services_code, '^#', '') AS salon_code, regexp_replace(retail_code, '^#', '') AS retail_code
    FROM store_register WHERE services_code IS NOT NULL
)
SELECT s.store_code AS salon_store_code, w.retail_code AS retail_store_code
FROM seen AS s LEFT JOIN walk AS w ON w.salon_code = s.store_code
