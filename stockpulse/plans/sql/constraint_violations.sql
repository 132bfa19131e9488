-- constraint violations
WITH
sites AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM warehouse_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
bins AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM bin_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
products AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM product_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false))),
movements AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _offset DESC) AS rn FROM movement_changes) WHERE rn = 1 AND NOT (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)))
SELECT 'warehouse_changes' AS table_name, id, 'not_null' AS rule, 'code' AS column_name FROM sites WHERE code IS NULL
UNION ALL
SELECT 'warehouse_changes' AS table_name, id, 'not_null' AS rule, 'name' AS column_name FROM sites WHERE name IS NULL
UNION ALL
SELECT 'bin_changes' AS table_name, id, 'not_null' AS rule, 'warehouse_id' AS column_name FROM bins WHERE warehouse_id IS NULL
UNION ALL
SELECT 'bin_changes' AS table_name, id, 'not_null' AS rule, 'code' AS column_name FROM bins WHERE code IS NULL
UNION ALL
SELECT 'bin_changes' AS table_name, id, 'not_null' AS rule, 'name' AS column_name FROM bins WHERE name IS NULL
UNION ALL
SELECT 'product_changes' AS table_name, id, 'not_null' AS rule, 'sku' AS column_name FROM products WHERE sku IS NULL
UNION ALL
SELECT 'product_changes' AS table_name, id, 'not_null' AS rule, 'name' AS column_name FROM products WHERE name IS NULL
UNION ALL
SELECT 'product_changes' AS table_name, id, 'not_null' AS rule, 'unit' AS column_name FROM products WHERE unit IS NULL
UNION ALL
SELECT 'movement_changes' AS table_name, id, 'not_null' AS rule, 'product_id' AS column_name FROM movements WHERE product_id IS NULL
UNION ALL
SELECT 'movement_changes' AS table_name, id, 'not_null' AS rule, 'location_id' AS column_name FROM movements WHERE location_id IS NULL
UNION ALL
SELECT 'movement_changes' AS table_name, id, 'not_null' AS rule, 'type' AS column_name FROM movements WHERE type IS NULL
UNION ALL
SELECT 'movement_changes' AS table_name, id, 'not_null' AS rule, 'qty' AS column_name FROM movements WHERE qty IS NULL
UNION ALL
SELECT 'movement_changes' AS table_name, id, 'not_null' AS rule, 'user_id' AS column_name FROM movements WHERE user_id IS NULL
UNION ALL
SELECT 'warehouse_changes', id, 'max_length', 'code' FROM sites WHERE length(code) > 20
UNION ALL
SELECT 'warehouse_changes', id, 'max_length', 'name' FROM sites WHERE length(name) > 255
UNION ALL
SELECT 'bin_changes', id, 'max_length', 'code' FROM bins WHERE length(code) > 20
UNION ALL
SELECT 'bin_changes', id, 'max_length', 'name' FROM bins WHERE length(name) > 255
UNION ALL
SELECT 'product_changes', id, 'max_length', 'sku' FROM products WHERE length(sku) > 50
UNION ALL
SELECT 'product_changes', id, 'max_length', 'name' FROM products WHERE length(name) > 255
UNION ALL
SELECT 'product_changes', id, 'max_length', 'unit' FROM products WHERE length(unit) > 20
UNION ALL
SELECT 'product_changes', id, 'max_length', 'barcode' FROM products WHERE length(barcode) > 64
UNION ALL
SELECT 'movement_changes', id, 'max_length', 'type' FROM movements WHERE length(type) > 10
UNION ALL
SELECT 'movement_changes', id, 'max_length', 'reference_no' FROM movements WHERE length(reference_no) > 100
UNION ALL
SELECT 'movement_changes', id, 'enum', 'type' FROM movements WHERE type NOT IN ('in', 'out', 'adjust')
UNION ALL
SELECT 'warehouse_changes', id, 'unique', 'code' FROM sites WHERE code IN (SELECT code FROM sites GROUP BY code HAVING count(*) > 1)
UNION ALL
SELECT 'product_changes', id, 'unique', 'sku' FROM products WHERE sku IN (SELECT sku FROM products GROUP BY sku HAVING count(*) > 1)
UNION ALL
SELECT 'product_changes', id, 'unique', 'barcode' FROM products WHERE barcode IN (SELECT barcode FROM products WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(*) > 1)
UNION ALL
SELECT 'bin_changes', id, 'unique', 'warehouse_id,code' FROM bins b WHERE (warehouse_id, code) IN (SELECT (warehouse_id, code) FROM bins WHERE warehouse_id IS NOT NULL AND code IS NOT NULL GROUP BY warehouse_id, code HAVING count(*) > 1)
UNION ALL
SELECT 'movement_changes', id, 'foreign_key', 'product_id' FROM movements WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'movement_changes', id, 'foreign_key', 'location_id' FROM movements WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM bins)
UNION ALL
SELECT 'bin_changes', id, 'foreign_key', 'warehouse_id' FROM bins WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT id FROM sites);
