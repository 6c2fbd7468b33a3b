SELECT coalesce(o.customer_id, user_id) AS customer_id, coalesce(order_date, session_date) AS activity_date,
       CASE WHEN session_count IS NULL THEN 'orders' WHEN order_count IS NULL THEN 'sessions' ELSE 'both' END
           AS found_in,
       order_count, revenue, session_count, page_views
FROM (
    SELECT customer_id, order_date, count(*) AS order_count, sum(total_amount) AS revenue FROM erp_orders GROUP BY ALL
) o
FULL JOIN (
    SELECT user_id, session_date, count(*) AS session_count, sum(page_views)::BIGINT AS page_views
    FROM web_sessions
    GROUP BY ALL
) ON o.customer_id = user_id AND order_date = session_date
