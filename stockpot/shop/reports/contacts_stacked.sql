SELECT unnest(['position', 'name']) AS stack_mode, 'crm' AS origin, customer_id, email, phone, country_code,
       NULL AS eml_addr, NULL AS phone_number
FROM crm_customers
UNION ALL
SELECT 'position', 'import', customer_id, eml_addr, phone_number, country_code, NULL, NULL FROM raw_customer_import
UNION ALL
SELECT 'name', 'import', customer_id, NULL, NULL, country_code, eml_addr, phone_number FROM raw_customer_import
