WITH files AS (
  SELECT 'country' AS feed, landing_file, max(landed_at) AS landed_at, count(*) AS rows FROM country_feed GROUP BY 1, 2
  UNION ALL
  SELECT 'currency', landing_file, max(landed_at), count(*) FROM currency_feed GROUP BY 1, 2
  UNION ALL
  SELECT 'towns', landing_file, max(landed_at), count(*) FROM town_feed GROUP BY 1, 2),
marked AS (
  SELECT *,
         lag(landed_at) OVER (PARTITION BY feed ORDER BY landed_at, landing_file) AS prev,
         count(*) OVER (PARTITION BY feed) AS files,
         row_number() OVER (PARTITION BY feed ORDER BY landed_at DESC, landing_file DESC) AS rk
  FROM files)
SELECT feed, landing_file AS latest_file, landed_at, rows, files,
       (epoch_us(landed_at) - epoch_us(prev)) / 86400000000.0 AS days_since_previous
FROM marked WHERE rk = 1
