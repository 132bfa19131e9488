-- change counts
SELECT table_name, op, count(DISTINCT _offset) AS changes, count(*) AS rows FROM (
SELECT 'warehouse_changes' AS table_name, CASE WHEN __op IN ('r', 'c', 'u', 'd') THEN __op ELSE 'unknown' END AS op, _offset FROM warehouse_changes
UNION ALL
SELECT 'bin_changes' AS table_name, CASE WHEN __op IN ('r', 'c', 'u', 'd') THEN __op ELSE 'unknown' END AS op, _offset FROM bin_changes
UNION ALL
SELECT 'product_changes' AS table_name, CASE WHEN __op IN ('r', 'c', 'u', 'd') THEN __op ELSE 'unknown' END AS op, _offset FROM product_changes
UNION ALL
SELECT 'movement_changes' AS table_name, CASE WHEN __op IN ('r', 'c', 'u', 'd') THEN __op ELSE 'unknown' END AS op, _offset FROM movement_changes
) GROUP BY table_name, op;
