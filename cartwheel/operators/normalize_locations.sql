-- Ship-to places trimmed, blanks squeezed, city in title case, state and country upper case.
WITH o AS (SELECT DISTINCT order_id, city, state, country FROM shop_orders),
s AS (
  SELECT order_id,
         nullif(regexp_replace(trim(regexp_replace(city, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g'), '') AS city,
         nullif(regexp_replace(trim(regexp_replace(state, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g'), '') AS state,
         nullif(regexp_replace(trim(regexp_replace(country, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g'), '') AS country
  FROM o
)
SELECT order_id,
       CASE WHEN city IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(city) + 1),
         lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(city, i - 1, 1), '[\pL\pN]')
                        THEN upper(substr(city, i, 1)) ELSE lower(substr(city, i, 1)) END), '') END AS city,
       upper(state) AS state, upper(country) AS country
FROM s
