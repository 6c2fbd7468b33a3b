-- uses: customer_orders_joined
SELECT region,
       sum(total_amount) FILTER (product_category = 'Electronics') AS electronics,
       sum(total_amount) FILTER (product_category = 'Clothing') AS clothing,
       sum(total_amount) FILTER (product_category = 'Food') AS food,
       sum(total_amount) FILTER (product_category = 'Home') AS home
FROM customer_orders_joined
GROUP BY region
