-- uses: customer_features
SELECT segment, count(*) AS customers, sum(total_orders)::BIGINT AS total_orders,
       sum(lifetime_revenue::DECIMAL(22, 2))::DOUBLE AS lifetime_revenue
FROM customer_features
GROUP BY segment
