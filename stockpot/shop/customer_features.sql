-- uses: customer_activity
WITH numbered AS (
    SELECT customer_id, total_orders, lifetime_revenue, (DATE '2025-01-01' - created_date)::INT AS age,
           row_number() OVER (ORDER BY total_orders, customer_id) AS by_orders,
           row_number() OVER (ORDER BY lifetime_revenue, customer_id) AS by_revenue,
           count(*) OVER () AS n
    FROM customer_activity
),
edges AS (SELECT quantile_cont(age, [0.2, 0.4, 0.6, 0.8]) AS ages FROM numbered),
scored AS (
    SELECT *,
           CASE WHEN age IS NOT NULL THEN 5 - len([edge FOR edge IN ages IF round(edge, 6) < age]) END AS recency,
           1 + len([k FOR k IN [1, 2, 3, 4] IF 5 * (by_orders - 1) > k * (n - 1)]) AS frequency,
           1 + len([k FOR k IN [1, 2, 3, 4] IF 5 * (by_revenue - 1) > k * (n - 1)]) AS monetary
    FROM numbered, edges
)
SELECT customer_id, total_orders, lifetime_revenue::DOUBLE AS lifetime_revenue, age AS account_age_days,
       lifetime_revenue::DOUBLE / nullif(total_orders, 0) AS avg_order_value,
       total_orders / (nullif(age, 0) / 30) AS orders_per_month,
       recency::INT AS recency_score, frequency::INT AS frequency_score, monetary::INT AS monetary_score,
       (recency + frequency + monetary)::INT AS rfm_score,
       CASE WHEN rfm_score >= 12 THEN 'Champion' WHEN rfm_score >= 9 THEN 'Loyal' WHEN rfm_score >= 6 THEN 'Potential'
            WHEN rfm_score >= 3 THEN 'At Risk' WHEN rfm_score < 3 THEN 'Hibernating' END AS segment
FROM scored
