-- route wire records
SELECT DISTINCT topic, split_part(topic, '.', 3) AS table_name, kafka_partition, kafka_offset, record_ts FROM wire_records WHERE topic IN ('depot.public.stock_movements', 'depot.public.products', 'depot.public.locations', 'depot.public.warehouses');
