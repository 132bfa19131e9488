-- operator activity
WITH
sites AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM warehouse_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
bins AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM bin_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
products AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM product_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
movements AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM movement_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)))
SELECT user_id, CAST(created_at AS DATE) AS day, count(*) AS movements, CAST(coalesce(sum(qty) FILTER (WHERE type = 'in'), 0) AS BIGINT) AS received_units, CAST(coalesce(sum(-CAST(qty AS BIGINT)) FILTER (WHERE type = 'out'), 0) AS BIGINT) AS shipped_units, count(*) FILTER (WHERE type = 'adjust') AS adjustments, CAST(coalesce(sum(abs(CAST(qty AS BIGINT))) FILTER (WHERE type = 'adjust'), 0) AS BIGINT) AS adjusted_units FROM movements WHERE created_at IS NOT NULL GROUP BY ALL;
