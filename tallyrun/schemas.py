"""Input table schemas. Readers pass them to Spark to avoid an extra scan for schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def make_struct_type(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRANSACTION_SCHEMA = make_struct_type(
    user_id=LONG,
    product_id=LONG,
    quantity=INT,
    price=DOUBLE,
    discount=DOUBLE,
    category=STRING,
    payment_method=STRING,
    region=STRING,
)
TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.fieldNames())

CATEGORY_META_SCHEMA = make_struct_type(category=STRING, vertical=STRING, tier=STRING)

OPTIONS_SCHEMA = make_struct_type(
    cache=BOOLEAN,
    cache_prefilter=BOOLEAN,
    broadcast=BOOLEAN,
    repartition=INT,
    coalesce=INT,
    aqe=BOOLEAN,
)

CHECKPOINTS_TYPE = MapType(STRING, make_struct_type(elapsed_s=DOUBLE, ram_mb=DOUBLE))

RUN_ENTRY_SCHEMA = make_struct_type(
    entry_id=LONG,
    experiment=STRING,
    saved_at=TIMESTAMP,
    total_s=DOUBLE,
    peak_ram_mb=DOUBLE,
    opts=OPTIONS_SCHEMA,
    checkpoints=CHECKPOINTS_TYPE,
)

TABLES = {
    "shop_transactions": TRANSACTION_SCHEMA,
    "category_meta": CATEGORY_META_SCHEMA,
    "price_ranges": make_struct_type(category=STRING, price_lo=DOUBLE, price_hi=DOUBLE),
    "uploads": make_struct_type(
        upload_id=LONG, target_path=STRING, uploaded_at=TIMESTAMP, declared_rows=LONG
    ),
    "upload_lines": make_struct_type(upload_id=LONG, line_no=LONG, line_text=STRING),
    "run_variants": make_struct_type(
        variant_name=STRING, variant_ord=INT, opts=OPTIONS_SCHEMA
    ),
    "storage_clusters": make_struct_type(
        cluster_tag=STRING, datanodes=INT, replication=INT, datanode_mem_mb=INT
    ),
    "run_entries": RUN_ENTRY_SCHEMA,
    "run_files": make_struct_type(
        file_id=LONG, collected_at=TIMESTAMP, json_text=STRING
    ),
    "step_samples": make_struct_type(
        run_id=LONG,
        experiment=STRING,
        step=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        heap_total_bytes=LONG,
        heap_free_bytes=LONG,
    ),
}
