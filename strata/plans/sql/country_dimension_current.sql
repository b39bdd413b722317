WITH coded AS (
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
SELECT * FROM dim
