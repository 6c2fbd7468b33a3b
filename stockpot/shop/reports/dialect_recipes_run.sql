SELECT order_id, if(ship_date IS NULL, 'open', 'shipped') AS stage, date_trunc('second', updated_at) AS changed_at,
       concat(
           CASE WHEN status = 'DELIVERED' THEN 'D' WHEN status IS NULL THEN 'N' END, '/',
           upper(strftime(order_date, '%d-%b-%Y')), '/', payment_method
       ) AS tag,
       year(order_date) AS order_year, 'M' || (100 * year(order_date) + month(order_date)) AS month_code,
       round(total_amount)::BIGINT AS whole_amount, lower(tag) LIKE '%card' AS by_card,
       row_number() OVER (PARTITION BY order_date ORDER BY total_amount DESC NULLS FIRST, order_id) AS day_rank
FROM erp_orders
