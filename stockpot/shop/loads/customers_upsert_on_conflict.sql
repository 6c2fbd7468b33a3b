-- uses: newest_customer_records
WITH paired AS (
    SELECT unnest(['update', 'ignore']) AS conflict_policy, customer_id, stored, incoming
    FROM (SELECT customer_id, [first_name, last_name, email, phone] AS stored FROM crm_customers)
    FULL JOIN (SELECT customer_id, [first_name, last_name, email, phone] AS incoming FROM newest_customer_records)
    USING (customer_id)
),
decided AS (
    SELECT *,
           CASE conflict_policy WHEN 'update' THEN coalesce(incoming, stored) ELSE coalesce(stored, incoming) END
               AS kept
    FROM paired
)
SELECT conflict_policy, customer_id, kept[1] AS first_name, kept[2] AS last_name, kept[3] AS email, kept[4] AS phone,
       CASE WHEN stored IS NULL THEN 'insert' WHEN kept IS DISTINCT FROM stored THEN 'update' ELSE 'unchanged' END
           AS upsert_action
FROM decided
