WITH filled AS (
WITH t AS (SELECT trim(country, ' ') AS country, trim(town, ' ') AS town, trim(cod_town, ' ') AS cod_town, landing_file, landed_at FROM town_feed)
SELECT country, town, CASE WHEN (cod_town IS NULL OR trim(CAST(cod_town AS VARCHAR), ' ') = '') THEN coalesce(CASE lower(trim(town, ' ')) WHEN 'amsterdam' THEN 'AMS' WHEN 'ankara' THEN 'ESB' WHEN 'asuncion' THEN 'ASU' WHEN 'bombay' THEN 'BOM' WHEN 'madrid' THEN 'MAD' WHEN 'quito' THEN 'UIO' WHEN 'rio de janeiro' THEN 'GIG' WHEN 'roma' THEN 'FCO' END, cod_town) ELSE cod_town END AS cod_town,
       landing_file, landed_at FROM t),
named AS (
  SELECT lower(trim(town, ' ')) AS town_key, nullif(lower(trim(country, ' ')), '') AS country_key, nullif(upper(trim(cod_town, ' ')), '') AS cod_town
  FROM filled WHERE trim(town, ' ') <> ''),
codes AS (
  SELECT town_key, cod_town, row_number() OVER (PARTITION BY town_key ORDER BY count(*) DESC, cod_town) AS rn
  FROM named WHERE cod_town IS NOT NULL GROUP BY town_key, cod_town),
countries AS (
  SELECT town_key, country_key, row_number() OVER (PARTITION BY town_key ORDER BY count(*) DESC, country_key) AS rn
  FROM named WHERE country_key IS NOT NULL GROUP BY town_key, country_key)
SELECT t.town_key, c.country_key, k.cod_town, t.rows
FROM (SELECT town_key, count(*) AS rows FROM named GROUP BY town_key) t
LEFT JOIN codes k ON k.town_key = t.town_key AND k.rn = 1 LEFT JOIN countries c ON c.town_key = t.town_key AND c.rn = 1
