-- resolve movements
WITH
sites AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM warehouse_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
bins AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM bin_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
products AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM product_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
movements AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM movement_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
skus AS (SELECT sku, min(id) AS product_id FROM products GROUP BY sku),
site_ids AS (SELECT code, min(id) AS wid FROM sites GROUP BY code),
firstbin AS (SELECT warehouse_id, min(id) AS bin_id FROM bins GROUP BY warehouse_id),
namedbin AS (SELECT warehouse_id, code, min(id) AS bin_id FROM bins GROUP BY warehouse_id, code),
cls AS (SELECT q.*, s.product_id, w.wid, fb.bin_id AS default_bin, nb.bin_id AS named_bin, CASE WHEN q.bin_code IS NOT NULL THEN nb.bin_id ELSE fb.bin_id END AS location_id, CASE WHEN s.product_id IS NULL THEN 'unknown_sku' WHEN w.wid IS NULL THEN 'unknown_site' WHEN q.bin_code IS NOT NULL AND nb.bin_id IS NULL THEN 'unknown_bin' WHEN q.bin_code IS NULL AND fb.bin_id IS NULL THEN 'no_bin' END AS reason FROM movement_requests q LEFT JOIN skus s ON q.sku = s.sku LEFT JOIN site_ids w ON q.site_code = w.code LEFT JOIN firstbin fb ON fb.warehouse_id = w.wid LEFT JOIN namedbin nb ON nb.warehouse_id = w.wid AND nb.code = q.bin_code),
resolved AS (SELECT request_id, batch_ref, product_id, location_id, type, qty, reference_no, requested_by AS user_id, requested_at AS created_at FROM cls WHERE reason IS NULL)
SELECT request_id, product_id, location_id, type, qty, reference_no, user_id, created_at FROM resolved;
