"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def require_columns(df: DataFrame, schema: StructType, source_name: str) -> None:
    """Raise ``SchemaError`` listing every declared column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")


def conform(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and select only the declared columns, in schema order."""
    require_columns(df, schema, source_name)
    return df if df.columns == schema.names else df.select(*schema.names)


INVOICE_LINES = schema_of(
    line_id=LONG,
    invoice_no=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=LONG,
    invoice_ts=TIME,
    unit_price=DOUBLE,
    customer_id=LONG,
    country=STRING,
    loaded_ts=TIME,
)

WORKBOOKS = schema_of(workbook_id=LONG, file_name=STRING, content=BINARY)

INVOICE_FEED = schema_of(message_id=LONG, received_ts=TIME, payload=STRING)

TELEMETRY = schema_of(
    event_id=LONG,
    customer_id=LONG,
    event_ts=TIME,
    event_type=STRING,
    stock_code=STRING,
    dwell_seconds=DOUBLE,
    received_ts=TIME,
)

ENTITY_REQUESTS = schema_of(
    request_id=LONG,
    customer_id=LONG,
    event_timestamp=TIME,
    stock_code=STRING,
    purchased=LONG,
)

SCORE_LOG = schema_of(
    score_id=LONG,
    model_version=STRING,
    customer_id=LONG,
    event_timestamp=TIME,
    purchase_probability=DOUBLE,
    purchased=LONG,
)

CUTOFF_CALENDAR = schema_of(cutoff_id=LONG, cutoff_ts=TIME, window_days=LONG)

TREE_NODES = schema_of(
    node_id=LONG,
    tree_no=LONG,
    is_root=BOOLEAN,
    feature=STRING,
    threshold=DOUBLE,
    yes_id=LONG,
    no_id=LONG,
    leaf_value=DOUBLE,
)
