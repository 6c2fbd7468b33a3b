-- Each table gets one more row, of nulls only, so that even an empty table shows its columns.
WITH cells AS (
    SELECT 'crm_customers' AS table_name, column_name, cell
    FROM (FROM crm_customers UNION ALL BY NAME SELECT NULL AS status)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (first_name, last_name, email, phone, status, region, country_code))
    UNION ALL
    SELECT 'raw_customer_import', column_name, cell
    FROM (FROM raw_customer_import UNION ALL BY NAME SELECT NULL AS status)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        cust_nm, eml_addr, country_code, phone_number, address_line_1, zip_code, first_name, last_name, status,
        full_address, created_text, credit_text, vip_text, points_text
    ))
    UNION ALL
    SELECT 'web_sessions', column_name, cell
    FROM (FROM web_sessions UNION ALL BY NAME SELECT NULL AS browser)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (session_id, device_type, browser, referrer_url))
),
tested AS (
    SELECT *, regexp_matches(cell, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS is_email,
           regexp_matches(cell, '[+(][0-9][0-9 ()-]{6,}[0-9]') AS is_phone
    FROM cells
)
SELECT table_name, column_name, count(cell) AS value_count, count(*) FILTER (is_email) AS email_hits,
       count(*) FILTER (is_phone) AS phone_hits, avg((is_email OR is_phone)::INT) AS hit_rate
FROM tested
GROUP BY ALL
