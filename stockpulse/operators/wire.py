"""Framed topic records: inspection, routing, schema coverage, Avro decoding and encoding.

Header work (base64, magic byte, schema id) stays in Spark expressions. Avro
bodies are decoded and encoded by a small per-record helper inside Arrow
batches (``mapInArrow``), because this Spark build has no Avro functions; the
records stay partitioned across tasks throughout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from stockpulse.functions import avro
from stockpulse.functions.wire import big_endian_u32, byte_at, value_bytes, wire_status

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

# Topic prefix of the captured inventory tables and the tables captured.
TOPIC_PREFIX = "depot.public."
CAPTURED_TABLES = ("stock_movements", "products", "locations", "warehouses")


def distinct_records(records: DataFrame) -> DataFrame:
    """Repeated reads of one record share topic, partition and offset and are identical."""
    return records.dropDuplicates(RECORD_KEY)


def inspect_wire_records(records: DataFrame) -> DataFrame:
    """Split values into magic byte, schema id and payload, and classify malformed records."""
    base = distinct_records(records).withColumn("_bytes", value_bytes())
    n = F.length("_bytes")
    return base.select(
        *RECORD_KEY,
        n.alias("byte_length"),
        F.when(n >= 1, byte_at("_bytes", 1)).alias("magic_byte"),
        F.when(n >= 5, big_endian_u32("_bytes", 2)).alias("schema_id"),
        F.when(n >= 5, F.expr("substring(_bytes, 6)")).alias("payload"),
        wire_status().alias("status"))


def wire_reject_counts(records: DataFrame) -> DataFrame:
    return inspect_wire_records(records).groupBy("topic", "status").agg(F.count(F.lit(1)).alias("records"))


def route_wire_records(records: DataFrame, tables: Sequence[str] = CAPTURED_TABLES) -> DataFrame:
    """Records of the captured inventory topics, once each, tagged with their table."""
    topics = [TOPIC_PREFIX + t for t in tables]
    kept = distinct_records(records.filter(F.col("topic").isin(*topics)))
    return kept.withColumn("table_name", F.substring_index("topic", ".", -1))


def schema_coverage(records: DataFrame, registry: DataFrame, tables: Sequence[str] = CAPTURED_TABLES) -> DataFrame:
    """Resolve every sound record's schema id; report unknown ids, foreign subjects and missing subjects."""
    ok = inspect_wire_records(records).filter(F.col("status") == "ok")
    counts = ok.groupBy("topic", "schema_id").agg(F.count(F.lit(1)).alias("records"))
    subjects = registry.select("schema_id", "subject")
    resolved = counts.join(subjects, "schema_id", "left")
    status = (F.when(F.col("subject").isNull(), F.lit("unknown"))
              .when(F.col("subject") == F.concat(F.col("topic"), F.lit("-value")), F.lit("registered"))
              .otherwise(F.lit("other_subject")))
    found = resolved.select("topic", "schema_id", "records", "subject", status.alias("status"))
    spark = records.sparkSession
    wanted = spark.createDataFrame(
        [(TOPIC_PREFIX + t, f"{TOPIC_PREFIX}{t}-{kind}") for t in tables for kind in ("value", "key")],
        "topic string, subject string")
    missing = (wanted.join(registry.select("subject"), "subject", "left_anti")
               .select("topic", F.lit(None).cast("long").alias("schema_id"), F.lit(0).cast("long").alias("records"),
                       "subject", F.lit("missing_subject").alias("status")))
    return found.unionByName(missing)


def registry_fields(registry: DataFrame, schema_ids: Sequence[int]) -> dict[int, list[avro.Field]]:
    """Parsed layouts of the given schema ids; only those few catalog rows reach the driver."""
    rows = registry.filter(F.col("schema_id").isin(*schema_ids)).select("schema_id", "schema_json").collect()
    return {int(r.schema_id): avro.parse_schema(r.schema_json) for r in rows}


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "enum": pa.string()}
_SPARK = {"long": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "enum": T.StringType()}


def decode_records(framed: DataFrame, layouts: dict[int, list[avro.Field]], columns: Sequence[str],
                   timestamp_columns: Sequence[str] = ()) -> DataFrame:
    """Decode ``payload`` by ``schema_id`` into ``columns``; undecodable rows carry ``decode_error``.

    The layout is chosen by schema id only. Timestamp columns come back as
    timestamps whatever unit the layout stores.
    """
    kinds: dict[str, str] = {}
    for fields in layouts.values():
        for f in fields:
            kinds.setdefault(f.name, f.kind)
    keep = [c for c in framed.columns if c != "payload"]
    out_fields = [framed.schema[c] for c in keep]
    out_fields += [T.StructField(c, _SPARK[kinds[c]], True) for c in columns]
    out_fields.append(T.StructField("decode_error", T.StringType(), True))
    out_schema = T.StructType(out_fields)
    arrow_types = {c: _ARROW[kinds[c]] for c in columns}
    plan = {sid: [(f, f.name in columns) for f in fields] for sid, fields in layouts.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.to_pydict()
            cols = {c: [] for c in columns}
            errors = []
            for sid, body in zip(data["schema_id"], data["payload"]):
                values = {}
                err = None
                fields = plan.get(sid)
                if fields is None:
                    err = "unknown_schema"
                else:
                    try:
                        decoded = avro.decode(body, [f for f, _ in fields])
                        values = {f.name: v for (f, _), v in zip(fields, decoded)}
                    except avro.TruncatedBody:
                        err = "truncated_body"
                    except (ValueError, UnicodeDecodeError):
                        err = "undecodable_body"
                for c in columns:
                    cols[c].append(values.get(c) if err is None else None)
                errors.append(err)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            arrays += [pa.array(cols[c], type=arrow_types[c]) for c in columns]
            arrays.append(pa.array(errors, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
                [batch.schema.field(c) for c in keep]
                + [pa.field(c, arrow_types[c]) for c in columns] + [pa.field("decode_error", pa.string())]))

    decoded = framed.mapInArrow(run, out_schema)
    for c in timestamp_columns:
        decoded = decoded.withColumn(c, F.timestamp_micros(F.col(c)))
    return decoded


def decode_topic(records: DataFrame, registry: DataFrame, table: str, schema_ids: Sequence[int],
                 columns: Sequence[str], timestamp_columns: Sequence[str]) -> DataFrame:
    """Every distinct record of one topic with decoded columns, or a quarantine reason in ``decode_error``."""
    inspected = inspect_wire_records(records.filter(F.col("topic") == TOPIC_PREFIX + table))
    layouts = registry_fields(registry, schema_ids)
    sound = inspected.filter(F.col("status") == "ok").select(*RECORD_KEY, "schema_id", "payload")
    decoded = decode_records(sound, layouts, columns, timestamp_columns)
    rejected = (inspected.filter(F.col("status") != "ok")
                .select(*RECORD_KEY, "schema_id", *[F.lit(None).cast(decoded.schema[c].dataType).alias(c)
                                                    for c in columns], F.col("status").alias("decode_error")))
    return decoded.unionByName(rejected)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("decode_error").isNull()).drop("decode_error")


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("decode_error").isNotNull()).select(
        *RECORD_KEY, F.col("decode_error").alias("reason"))


def encode_records(rows: DataFrame, fields: list[avro.Field], schema_id: int, columns: Sequence[str],
                   timestamp_columns: Sequence[str] = (), out: str = "value_bytes",
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Encode ``columns`` (in layout order) as framed Avro; rows the layout cannot hold get ``encode_error``."""
    staged = rows
    for c in timestamp_columns:
        staged = staged.withColumn(c, F.unix_micros(F.col(c)))
    keep = list(keep if keep is not None else rows.columns)
    out_schema = T.StructType([staged.schema[c] for c in keep]
                              + [T.StructField(out, T.BinaryType(), True),
                                 T.StructField("encode_error", T.StringType(), True)])
    by_name = {f.name: f for f in fields}
    ordered = [by_name[c] for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.to_pydict()
            n = batch.num_rows
            blobs, errors = [], []
            for i in range(n):
                try:
                    body = avro.encode([data[c][i] for c in columns], ordered)
                    blobs.append(avro.frame(schema_id, body))
                    errors.append(None)
                except (ValueError, TypeError, OverflowError) as exc:
                    blobs.append(None)
                    errors.append(str(exc))
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(
                arrays + [pa.array(blobs, type=pa.binary()), pa.array(errors, type=pa.string())],
                schema=pa.schema([batch.schema.field(c) for c in keep]
                                 + [pa.field(out, pa.binary()), pa.field("encode_error", pa.string())]))

    encoded = staged.select(*dict.fromkeys([*keep, *columns])).mapInArrow(run, out_schema)
    for c in timestamp_columns:
        if c in keep:
            encoded = encoded.withColumn(c, F.timestamp_micros(F.col(c)))
    return encoded

