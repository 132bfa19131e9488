-- inspect wire records
WITH ins AS (SELECT topic, kafka_partition, kafka_offset, b, octet_length(b) AS byte_length, CASE WHEN octet_length(b) >= 1 THEN CAST(('0x' || substr(hex(b), 1, 2)) AS INTEGER) END AS magic_byte, CASE WHEN octet_length(b) >= 5 THEN CAST(('0x' || substr(hex(b), 3, 8)) AS BIGINT) END AS schema_id, CASE WHEN octet_length(b) >= 5 THEN unhex(substr(hex(b), 11)) END AS payload, CASE WHEN value_bytes IS NULL AND value_b64 IS NULL THEN 'null_value' WHEN value_bytes IS NULL AND NOT ok64 THEN 'invalid_base64' WHEN octet_length(b) < 5 THEN 'too_short' WHEN substr(hex(b), 1, 2) <> '00' THEN 'bad_magic' ELSE 'ok' END AS status FROM (SELECT *, coalesce(value_bytes, CASE WHEN ok64 THEN from_base64(value_b64) END) AS b FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *, regexp_full_match(value_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AS ok64 FROM wire_records)))
SELECT topic, kafka_partition, kafka_offset, CAST(byte_length AS INTEGER) AS byte_length, magic_byte, schema_id, payload, status FROM ins;
