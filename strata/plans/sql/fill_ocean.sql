WITH c AS (SELECT trim(Country, ' ') AS Country, trim(Citizens, ' ') AS Citizens, trim(Continent, ' ') AS Continent, trim(Oceans, ' ') AS Oceans, trim(country_code, ' ') AS country_code,
                  Capital, landing_file, landed_at FROM country_feed)
SELECT Country, Citizens, Continent,
       CASE WHEN (Oceans IS NULL OR trim(CAST(Oceans AS VARCHAR), ' ') = '') THEN coalesce(CASE lower(trim(Country, ' ')) WHEN 'brasil' THEN 'Atlantico' WHEN 'colombia' THEN 'Pacifico' WHEN 'ecuador' THEN 'Pacifico' WHEN 'españa' THEN 'Mediterraneo' WHEN 'holanda' THEN 'Atlantico' WHEN 'india' THEN 'Indico' WHEN 'italia' THEN 'Mediterraneo' WHEN 'suiza' THEN 'Mediterraneo' WHEN 'turquia' THEN 'Indico' END, Oceans) ELSE Oceans END AS Oceans,
       country_code, Capital, landing_file, landed_at FROM c
