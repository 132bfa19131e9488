-- min stock changes
SELECT id, sku, prev_ms AS old_min_stock, min_stock AS new_min_stock, make_timestamptz(__source_ts_ms * 1000) AS changed_at, _offset FROM (SELECT *, lag(min_stock) OVER (PARTITION BY id ORDER BY _offset) AS prev_ms, lag(_offset) OVER (PARTITION BY id ORDER BY _offset) AS prev_off FROM (SELECT DISTINCT ON (_offset) * FROM product_changes) WHERE NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))) WHERE prev_off IS NOT NULL AND min_stock IS DISTINCT FROM prev_ms;
