-- bin balance
WITH
sites AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM warehouse_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
bins AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM bin_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
products AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM product_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
movements AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM movement_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)))
SELECT location_id, product_id, CAST(sum(qty) AS BIGINT) AS qty, count(*) AS movement_count, max(created_at) AS last_movement_at FROM movements WHERE location_id IS NOT NULL AND product_id IS NOT NULL GROUP BY location_id, product_id;
