SELECT item_id, product_id, product_name, category, brand, currency, quantity::BIGINT * i.unit_price AS amount,
       rate_to_usd, amount::DOUBLE * coalesce(rate_to_usd, 1) AS amount_usd
FROM order_items i
LEFT JOIN products_catalog USING (product_id)
LEFT JOIN exchange_rates ON currency_code = currency AND effective_date = DATE '2025-01-01'
