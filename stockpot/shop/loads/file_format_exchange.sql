SELECT unnest(['csv', 'tsv', 'json', 'parquet']) AS file_format, internal_id, customer_id, cust_nm, eml_addr,
       phone_number, address_line_1, zip_code, full_address, changed_at
FROM raw_customer_import
