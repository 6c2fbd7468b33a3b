-- uses: customer_activity, product_metrics, customer_orders_joined, high_value_customers, regional_sales_summary
SELECT 'customer_360' AS dataset, 1 AS wave, 1 AS run_no, count(*) AS row_count FROM customer_activity
UNION ALL SELECT 'product_metrics', 1, 1, count(*) FROM product_metrics
UNION ALL SELECT 'customer_orders_joined', 1, 1, count(*) FROM customer_orders_joined
UNION ALL SELECT 'customer_features', 2, 2, count(*) FROM customer_activity
UNION ALL SELECT 'high_value_customers', 2, 2, count(*) FROM high_value_customers
UNION ALL SELECT 'regional_sales_summary', 2, 2, count(*) FROM regional_sales_summary
