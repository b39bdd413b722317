SELECT trim(Country, ' ') AS Country, trim(Citizens, ' ') AS Citizens, trim(Continent, ' ') AS Continent, trim(Oceans, ' ') AS Oceans, trim(country_code, ' ') AS country_code,
       Capital, landing_file, landed_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ExtractedAt
FROM country_feed
