-- Negative values in money columns that must not be negative.
SELECT 'shop_products' AS table_name, 'base_price' AS column_name, count(base_price) AS checked, count(*) FILTER (WHERE base_price < 0) AS violations FROM shop_products
UNION ALL SELECT 'shop_products', 'base_price_original', count(base_price_original), count(*) FILTER (WHERE base_price_original < 0) FROM shop_products
UNION ALL SELECT 'order_lines', 'list_price', count(list_price), count(*) FILTER (WHERE list_price < 0) FROM order_lines
UNION ALL SELECT 'order_lines', 'net_price', count(net_price), count(*) FILTER (WHERE net_price < 0) FROM order_lines
UNION ALL SELECT 'order_lines', 'unit_cogs', count(unit_cogs), count(*) FILTER (WHERE unit_cogs < 0) FROM order_lines
UNION ALL SELECT 'shop_orders', 'revenue', count(revenue), count(*) FILTER (WHERE revenue < 0) FROM shop_orders
UNION ALL SELECT 'campaign_spend', 'spend', count(spend), count(*) FILTER (WHERE spend < 0) FROM campaign_spend
UNION ALL SELECT 'campaign_spend', 'spend_allocated', count(spend_allocated), count(*) FILTER (WHERE spend_allocated < 0) FROM campaign_spend
UNION ALL SELECT 'channel_spend', 'spend', count(spend), count(*) FILTER (WHERE spend < 0) FROM channel_spend
