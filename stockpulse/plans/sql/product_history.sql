-- product history
SELECT id, _offset, sku, name, unit, barcode, min_stock, make_timestamptz(__source_ts_ms * 1000) AS valid_from, make_timestamptz(next_ts * 1000) AS valid_to, next_offset IS NULL AS is_current FROM (SELECT *, lead(__source_ts_ms) OVER (PARTITION BY id ORDER BY _offset) AS next_ts, lead(_offset) OVER (PARTITION BY id ORDER BY _offset) AS next_offset FROM (SELECT DISTINCT ON (_offset) * FROM product_changes)) WHERE NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false));
