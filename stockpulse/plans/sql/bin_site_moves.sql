-- bin site moves
SELECT id, code, prev_wh AS from_warehouse_id, warehouse_id AS to_warehouse_id, make_timestamptz(__source_ts_ms * 1000) AS moved_at, _offset FROM (SELECT *, lag(warehouse_id) OVER (PARTITION BY id ORDER BY _offset) AS prev_wh, lag(_offset) OVER (PARTITION BY id ORDER BY _offset) AS prev_off FROM (SELECT DISTINCT ON (_offset) * FROM bin_changes) WHERE NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))) WHERE prev_off IS NOT NULL AND warehouse_id IS DISTINCT FROM prev_wh;
