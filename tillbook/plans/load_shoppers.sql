-- One shoppers row per key (NULL keys equal), the first by the stated order, stamped with the load time.
SELECT * EXCLUDE (rn), TIMESTAMP '2025-01-01 00:00:00' AS loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY name ASC NULLS LAST, sex ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone_area ASC NULLS LAST, phone ASC NULLS LAST, mobile_area ASC NULLS LAST, mobile ASC NULLS LAST, email ASC NULLS LAST, type_code ASC NULLS LAST, signup_store ASC NULLS LAST, signed_up_at ASC NULLS LAST, born_at ASC NULLS LAST) AS rn FROM shoppers
) WHERE rn = 1
