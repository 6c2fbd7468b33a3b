WITH texts AS (
    SELECT internal_id, customer_id, nullif(trim(COLUMNS('_text$'), ' '), '') FROM raw_customer_import
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_text, '\d{4}-\d\d-\d\d') THEN try_strptime(created_text, '%Y-%m-%d')
                WHEN regexp_full_match(created_text, '\d\d-\w{3}-\d{4}') THEN try_strptime(created_text, '%d-%b-%Y')
                WHEN regexp_full_match(created_text, '\d\d/\d\d/\d{4}') THEN try_strptime(created_text, '%m/%d/%Y')
                WHEN regexp_full_match(created_text, '\d{4}/\d\d/\d\d') THEN try_strptime(created_text, '%Y/%m/%d')
           END::DATE AS any_date,
           CASE WHEN year(any_date) > 0 THEN any_date END AS created_date,
           CASE WHEN regexp_full_match(credit_text, '[+-]?\d+(\.\d+)?') THEN try_cast(credit_text AS DECIMAL(12, 2)) END
               AS credit_limit,
           CASE WHEN lower(vip_text) IN ('true', '1') THEN true WHEN lower(vip_text) IN ('false', '0') THEN false END
               AS is_vip,
           CASE WHEN regexp_full_match(points_text, '[+-]?\d+') THEN try_cast(points_text AS INT) END AS loyalty_points
    FROM texts
),
checked AS (
    SELECT internal_id, customer_id, created_date, credit_limit, is_vip, loyalty_points,
           [name FOR name IN [
               CASE WHEN customer_id IS NULL THEN 'customer_id' END,
               CASE WHEN created_date IS NULL AND created_text IS NOT NULL THEN 'created_date' END,
               CASE WHEN credit_limit IS NULL AND credit_text IS NOT NULL THEN 'credit_limit' END,
               CASE WHEN is_vip IS NULL AND vip_text IS NOT NULL THEN 'is_vip' END,
               CASE WHEN loyalty_points IS NULL AND points_text IS NOT NULL THEN 'loyalty_points' END
           ] IF name IS NOT NULL] AS bad_columns
    FROM typed
)
SELECT *, len(bad_columns) = 0 AS accepted FROM checked
