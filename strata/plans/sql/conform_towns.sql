SELECT trim(country, ' ') AS country, trim(town, ' ') AS town, trim(cod_town, ' ') AS cod_town, landing_file, landed_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ExtractedAt
FROM town_feed
