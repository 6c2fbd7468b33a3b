-- uses: customer_activity
SELECT customer_id,
       concat(first_name, ' ', last_name) AS full_name,
       coalesce(email, 'unknown@company.com') AS email,
       coalesce(phone, 'N/A') AS phone,
       region,
       CASE status WHEN 'A' THEN 'Active' WHEN 'I' THEN 'Inactive' WHEN 'S' THEN 'Suspended' ELSE 'Unknown' END
           AS status_label,
       strftime(created_date, '%Y-%m-%d') AS created_date_str,
       last_login::DATE AS last_login_date,
       DATE '2025-01-01' AS snapshot_date,
       total_orders,
       lifetime_revenue,
       (SELECT count(*) FROM web_sessions w WHERE w.user_id = a.customer_id AND w.session_date >= DATE '2024-10-01')
           AS web_sessions,
       product_categories,
       row_number() OVER (PARTITION BY region ORDER BY lifetime_revenue DESC, customer_id) AS region_rank
FROM customer_activity a
