SELECT customer_id, cust_nm AS customer_name, lower(eml_addr) AS email_address, upper(country_code) AS country_code,
       coalesce(phone_number, 'N/A') AS phone_number, replace(address_line_1, '  ', ' ') AS address_line_1,
       substring(zip_code, 1, 10) AS zip_code, first_name, last_name, status,
       first_name || ' ' || last_name AS full_name, string_split(full_address, ',') AS full_address_parts
FROM raw_customer_import
WHERE status <> 'DELETED'
