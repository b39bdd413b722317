WITH a AS (SELECT count(*) AS n FROM town_feed WHERE landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
b AS (SELECT count(*) AS n FROM town_feed WHERE NOT (landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') OR landed_at IS NULL)
SELECT * FROM (VALUES (1, 'overwrite', false), (2, 'append', false), (3, 'ignore', false), (4, 'error', true), (5, 'overwrite', false)) v(step, mode, failed),
LATERAL (SELECT CASE v.step WHEN 1 THEN a.n WHEN 5 THEN b.n ELSE a.n + b.n END AS rows_after FROM a, b)
