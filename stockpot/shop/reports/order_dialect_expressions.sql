SELECT order_id,
       upper(strftime(order_date, '%d-%b-%Y')) AS date_text,
       year(order_date)::INT AS order_year,
       quarter(order_date)::INT AS order_quarter,
       dayofweek(order_date)::INT AS day_of_week,
       order_date + 30 AS due_date,
       (order_date + INTERVAL 1 MONTH)::DATE AS next_month_postgres,
       CASE WHEN order_date = last_day(order_date) THEN last_day(order_date + 1) ELSE next_month_postgres END
           AS next_month_oracle,
       (ship_date - order_date)::INT AS days_to_ship,
       CASE WHEN status = 'DELIVERED' THEN 'D' WHEN status = 'CANCELLED' THEN 'C' WHEN status IS NULL THEN 'N'
            ELSE 'O' END AS status_code,
       status || '/' || payment_method AS label_postgres,
       concat(status, '/', payment_method) AS label_oracle,
       is_returned::INT AS returned_bit
FROM erp_orders
