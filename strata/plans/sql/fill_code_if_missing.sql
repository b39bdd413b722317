WITH c AS (SELECT trim(Country, ' ') AS Country, trim(Citizens, ' ') AS Citizens, trim(Continent, ' ') AS Continent, trim(Oceans, ' ') AS Oceans, trim(country_code, ' ') AS country_code,
                  Capital, landing_file, landed_at FROM country_feed)
SELECT Country, Citizens, Continent, Oceans,
       CASE WHEN (country_code IS NULL OR trim(CAST(country_code AS VARCHAR), ' ') = '') THEN coalesce(CASE lower(trim(Country, ' ')) WHEN 'brasil' THEN 'BR' WHEN 'colombia' THEN 'CO' WHEN 'ecuador' THEN 'EC' WHEN 'españa' THEN 'ES' WHEN 'holanda' THEN 'NL' WHEN 'india' THEN 'IN' WHEN 'italia' THEN 'IT' WHEN 'suiza' THEN 'CH' WHEN 'turquia' THEN 'TR' END, country_code) ELSE country_code END AS country_code,
       Capital, landing_file, landed_at FROM c
