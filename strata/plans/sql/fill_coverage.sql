WITH c AS (SELECT trim(Country, ' ') AS Country, trim(Citizens, ' ') AS Citizens, trim(Continent, ' ') AS Continent, trim(Oceans, ' ') AS Oceans, trim(country_code, ' ') AS country_code,
                  Capital, landing_file, landed_at FROM country_feed), t AS (SELECT trim(country, ' ') AS country, trim(town, ' ') AS town, trim(cod_town, ' ') AS cod_town, landing_file, landed_at FROM town_feed),
cur AS (SELECT CASE WHEN TRY_CAST(trunc(TRY_CAST(trim(value, ' ') AS DECIMAL(38, 9))) AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(trunc(TRY_CAST(trim(value, ' ') AS DECIMAL(38, 9))) AS INTEGER) END AS value FROM currency_feed),
oce AS (SELECT Oceans AS b, CASE WHEN (Oceans IS NULL OR trim(CAST(Oceans AS VARCHAR), ' ') = '') THEN coalesce(CASE lower(trim(Country, ' ')) WHEN 'brasil' THEN 'Atlantico' WHEN 'colombia' THEN 'Pacifico' WHEN 'ecuador' THEN 'Pacifico' WHEN 'españa' THEN 'Mediterraneo' WHEN 'holanda' THEN 'Atlantico' WHEN 'india' THEN 'Indico' WHEN 'italia' THEN 'Mediterraneo' WHEN 'suiza' THEN 'Mediterraneo' WHEN 'turquia' THEN 'Indico' END, Oceans) ELSE Oceans END AS a FROM c),
cod AS (SELECT country_code AS b, coalesce(CASE Country WHEN 'Brasil' THEN 'BR' WHEN 'Colombia' THEN 'CO' WHEN 'Ecuador' THEN 'EC' WHEN 'España' THEN 'ES' WHEN 'Holanda' THEN 'NL' WHEN 'India' THEN 'IN' WHEN 'Italia' THEN 'IT' WHEN 'Suiza' THEN 'CH' WHEN 'Turquia' THEN 'TR' END, country_code) AS a FROM c),
twn AS (SELECT cod_town AS b, CASE WHEN (cod_town IS NULL OR trim(CAST(cod_town AS VARCHAR), ' ') = '') THEN coalesce(CASE lower(trim(town, ' ')) WHEN 'amsterdam' THEN 'AMS' WHEN 'ankara' THEN 'ESB' WHEN 'asuncion' THEN 'ASU' WHEN 'bombay' THEN 'BOM' WHEN 'madrid' THEN 'MAD' WHEN 'quito' THEN 'UIO' WHEN 'rio de janeiro' THEN 'GIG' WHEN 'roma' THEN 'FCO' END, cod_town) ELSE cod_town END AS a FROM t)
SELECT 'country' AS table_name, 'Oceans' AS column_name, count(*) AS rows, count(a) AS non_null,
       count(*) FILTER (WHERE (b IS NULL OR trim(CAST(b AS VARCHAR), ' ') = '') AND NOT (a IS NULL OR trim(CAST(a AS VARCHAR), ' ') = '')) AS filled FROM oce
UNION ALL SELECT 'country', 'country_code', count(*), count(a), count(*) FILTER (WHERE (b IS NULL OR trim(CAST(b AS VARCHAR), ' ') = '') AND NOT (a IS NULL OR trim(CAST(a AS VARCHAR), ' ') = '')) FROM cod
UNION ALL SELECT 'towns', 'cod_town', count(*), count(a), count(*) FILTER (WHERE (b IS NULL OR trim(CAST(b AS VARCHAR), ' ') = '') AND NOT (a IS NULL OR trim(CAST(a AS VARCHAR), ' ') = '')) FROM twn
UNION ALL SELECT 'currency', 'value', count(*), count(*), count(*) FILTER (WHERE value IS NULL) FROM cur
