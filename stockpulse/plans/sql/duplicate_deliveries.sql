-- duplicate deliveries
SELECT id, __op AS op, min(_offset) AS first_offset, max(_offset) AS last_offset, count(DISTINCT _offset) AS copies FROM movement_changes GROUP BY id, __op, product_id, location_id, type, qty, reference_no, note, user_id, created_at, updated_at HAVING count(DISTINCT _offset) >= 2;
