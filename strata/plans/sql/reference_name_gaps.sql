WITH named AS (
  SELECT 'country' AS feed, Country AS name FROM country_feed
  UNION ALL SELECT 'currency', country FROM currency_feed
  UNION ALL SELECT 'towns', country FROM town_feed)
SELECT lower(trim(name, ' ')) AS country_key, count(*) FILTER (feed = 'country') AS country_rows,
       count(*) FILTER (feed = 'currency') AS currency_rows, count(*) FILTER (feed = 'towns') AS town_rows
FROM named WHERE trim(name, ' ') <> '' GROUP BY 1
