WITH t AS (SELECT trim(country, ' ') AS country, trim(town, ' ') AS town, trim(cod_town, ' ') AS cod_town, landing_file, landed_at FROM town_feed)
SELECT country, town, CASE WHEN (cod_town IS NULL OR trim(CAST(cod_town AS VARCHAR), ' ') = '') THEN coalesce(CASE lower(trim(town, ' ')) WHEN 'amsterdam' THEN 'AMS' WHEN 'ankara' THEN 'ESB' WHEN 'asuncion' THEN 'ASU' WHEN 'bombay' THEN 'BOM' WHEN 'madrid' THEN 'MAD' WHEN 'quito' THEN 'UIO' WHEN 'rio de janeiro' THEN 'GIG' WHEN 'roma' THEN 'FCO' END, cod_town) ELSE cod_town END AS cod_town,
       landing_file, landed_at FROM t
