SELECT DISTINCT ON (customer_id) *, eml_addr AS email, phone_number AS phone
FROM raw_customer_import
WHERE customer_id IS NOT NULL
ORDER BY customer_id, changed_at DESC NULLS LAST, internal_id DESC
