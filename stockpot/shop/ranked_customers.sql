-- uses: customer_activity
SELECT customer_id, region, lifetime_revenue,
       rank() OVER (PARTITION BY region ORDER BY lifetime_revenue) AS revenue_rank
FROM customer_activity
