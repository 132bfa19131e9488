-- sign mismatches
WITH
sites AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM warehouse_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
bins AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM bin_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
products AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM product_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
movements AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM movement_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)))
SELECT id, product_id, location_id, type, qty, created_at, CASE WHEN qty = 0 THEN 'zero_qty' WHEN type = 'in' AND qty < 0 THEN 'negative_in' WHEN type = 'out' AND qty > 0 THEN 'positive_out' END AS issue FROM movements WHERE qty = 0 OR (type = 'in' AND qty < 0) OR (type = 'out' AND qty > 0);
