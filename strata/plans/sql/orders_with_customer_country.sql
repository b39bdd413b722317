WITH cur AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, landing_file, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST) AS rn
        FROM book_orders)
  WHERE rn = 1), iso AS (
  SELECT customer_id,
         (['EC', 'IT', 'TR', 'ES', 'CO', 'CH', 'NL', 'IN', 'BR'])[
           1 + CAST((CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) * 9) // 4294967296 AS BIGINT)
         ] AS iso_code
  FROM (SELECT DISTINCT customer_id FROM customer_records)), coded AS (
  SELECT upper(trim(country_code, ' ')) AS country_code,
         nullif(trim(Country, ' '), '') AS Country, nullif(trim(Continent, ' '), '') AS Continent,
         nullif(trim(Oceans, ' '), '') AS Oceans, landed_at, landing_file, trim(Country, ' ') AS country_order
  FROM country_feed
  WHERE regexp_full_match(upper(trim(country_code, ' ')), '[A-Z]{2}')),
dim AS (
  SELECT country_code, Country, Continent, Oceans, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY country_code
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST, country_order DESC NULLS LAST) AS rn
        FROM coded)
  WHERE rn = 1)
SELECT o.order_id, o.customer_id, i.iso_code, d.Country AS country_name, d.Continent AS continent
FROM cur o JOIN iso i ON o.customer_id = i.customer_id JOIN dim d ON i.iso_code = d.country_code
