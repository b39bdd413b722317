WITH coded AS (
  SELECT upper(trim(country_code, ' ')) AS country_code,
         nullif(trim(Country, ' '), '') AS Country, nullif(trim(Continent, ' '), '') AS Continent,
         nullif(trim(Oceans, ' '), '') AS Oceans, landed_at, landing_file, trim(Country, ' ') AS country_order
  FROM country_feed
  WHERE regexp_full_match(upper(trim(country_code, ' ')), '[A-Z]{2}')),
per_extract AS (
  SELECT country_code, landed_at, Country, Continent, Oceans
  FROM (SELECT *, row_number() OVER (PARTITION BY country_code, landed_at
                  ORDER BY landing_file DESC NULLS LAST, country_order DESC NULLS LAST) AS rn FROM coded)
  WHERE rn = 1),
marked AS (
  SELECT *, lag(Country) OVER w AS pc, lag(Continent) OVER w AS pk, lag(Oceans) OVER w AS po,
         row_number() OVER w AS i
  FROM per_extract WINDOW w AS (PARTITION BY country_code ORDER BY landed_at)),
starts AS (
  SELECT * FROM marked
  WHERE i = 1 OR Country IS DISTINCT FROM pc OR Continent IS DISTINCT FROM pk OR Oceans IS DISTINCT FROM po)
SELECT country_code, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY country_code ORDER BY landed_at) AS valid_to,
       Country, Continent, Oceans,
       lead(landed_at) OVER (PARTITION BY country_code ORDER BY landed_at) IS NULL AS is_current
FROM starts
