-- stream adjustment watch
WITH firsts AS (SELECT * FROM movement_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY _offset) = 1),
cand AS (SELECT id AS mid, location_id, product_id, qty, reference_no, note, created_at, __source_ts_ms AS t FROM firsts WHERE type = 'adjust' AND abs(CAST(qty AS BIGINT)) >= 10),
bv AS (SELECT x.mid, x.* EXCLUDE (mid, rn) FROM (SELECT s.mid, d.*, row_number() OVER (PARTITION BY s.mid ORDER BY d._offset DESC) AS rn FROM cand s JOIN bin_changes d ON d.id = s.location_id AND d.__source_ts_ms <= s.t) x WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
cb AS (SELECT cand.*, bv.warehouse_id FROM cand JOIN bv USING (mid)),
sv AS (SELECT x.mid, x.* EXCLUDE (mid, rn) FROM (SELECT s.mid, d.*, row_number() OVER (PARTITION BY s.mid ORDER BY d._offset DESC) AS rn FROM cb s JOIN warehouse_changes d ON d.id = s.warehouse_id AND d.__source_ts_ms <= s.t) x WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
pv AS (SELECT x.mid, x.* EXCLUDE (mid, rn) FROM (SELECT s.mid, d.*, row_number() OVER (PARTITION BY s.mid ORDER BY d._offset DESC) AS rn FROM cand s JOIN product_changes d ON d.id = s.product_id AND d.__source_ts_ms <= s.t) x WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)))
SELECT cand.mid AS movement_id, sv.code AS warehouse_code, pv.sku, pv.name AS product_name, cand.qty AS adjustment_qty, cand.reference_no AS opname_ref, cand.note AS reason, cand.created_at AS adjusted_at FROM cand JOIN sv USING (mid) JOIN pv USING (mid);
