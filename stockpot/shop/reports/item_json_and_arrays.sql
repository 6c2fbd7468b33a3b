WITH items AS (
    SELECT item_id, product_id,
           CASE WHEN json_valid(details) AND regexp_matches(details, '^\s*\{') THEN details END::JSON AS doc
    FROM order_items
)
SELECT item_id,
       doc IS NOT NULL AS is_object,
       CASE WHEN json_type(doc, '$.channel') = 'VARCHAR' THEN doc ->> '$.channel' END AS channel,
       CASE WHEN json_type(doc, '$.promo.code') = 'VARCHAR' THEN doc ->> '$.promo.code' END AS promo_code,
       CASE WHEN json_type(doc, '$.promo.pct') LIKE '%BIGINT' THEN try_cast(doc ->> '$.promo.pct' AS BIGINT) END
           AS promo_pct,
       list_contains(json_extract(doc, '$.labels[*]')::VARCHAR[], '"fragile"') AS is_fragile,
       len(tags)::INT AS tag_count,
       list_contains(tags, 'sale') AS on_sale,
       attributes['colour'] AS colour
FROM items
LEFT JOIN products_catalog USING (product_id)
