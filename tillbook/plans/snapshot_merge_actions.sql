-- What the load of the shopper snapshot does to each code of the earlier raw table.
WITH snapshot AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY name ASC NULLS LAST, sex ASC NULLS LAST, city ASC NULLS LAST,
            state ASC NULLS LAST, country ASC NULLS LAST, phone_area ASC NULLS LAST, phone ASC NULLS LAST, mobile_area ASC NULLS LAST,
            mobile ASC NULLS LAST, email ASC NULLS LAST, type_code ASC NULLS LAST, signup_store ASC NULLS LAST,
            signed_up_at ASC NULLS LAST, born_at ASC NULLS LAST) AS rn
        FROM shoppers
    ) WHERE rn = 1
),
old AS (SELECT code, row(*COLUMNS(* EXCLUDE (code, loaded_at))) AS attributes FROM previous_shoppers),
new AS (SELECT code, row(*COLUMNS(* EXCLUDE (code))) AS attributes FROM snapshot)
SELECT coalesce(n.code, o.code) AS code,
       CASE WHEN o.code IS NULL THEN 'insert' WHEN n.code IS NULL THEN 'delete'
            WHEN o.attributes IS NOT DISTINCT FROM n.attributes THEN 'keep' ELSE 'update' END AS action
FROM old AS o FULL JOIN new AS n ON n.code = o.code
