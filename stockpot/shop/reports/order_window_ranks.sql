SELECT order_id, product_category,
       row_number() OVER in_sequence AS row_no,
       rank() OVER by_amount AS amount_rank,
       dense_rank() OVER by_amount AS amount_dense_rank,
       percent_rank() OVER by_amount AS amount_percent_rank,
       cume_dist() OVER by_amount AS amount_cume_dist,
       (ntile(4) OVER in_sequence)::INT AS quartile
FROM erp_orders
WINDOW by_amount AS (PARTITION BY product_category ORDER BY total_amount NULLS FIRST),
       in_sequence AS (PARTITION BY product_category ORDER BY total_amount NULLS FIRST, order_id)
