"""Invoice line field mapping and type casting, shared by the workbook and feed sources."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from cutline.functions.parsing import parse_number, parse_whole_number

# Maps the source system's field names to column names.
FIELD_TO_COLUMN = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
FIELDS = tuple(FIELD_TO_COLUMN)
REQUIRED_FIELDS = tuple(
    field for field in FIELDS if field not in ("Description", "Country")
)

OK = "ok"
REJECTED = "rejected"
UNATTRIBUTED = "unattributed"


def cast_raw_fields(
    df: DataFrame, parse_timestamp: Callable[[Column], Column]
) -> DataFrame:
    """Cast the string fields of the ``raw`` struct to typed columns and add a ``status``.

    A row is rejected if it already has a ``reason``, or if a field fails to parse, which is then
    recorded as its reason. Other rows are unattributed if ``customer_id`` is null, otherwise ok.
    """
    parsers = {
        "Quantity": parse_whole_number,
        "InvoiceDate": parse_timestamp,
        "UnitPrice": parse_number,
        "CustomerID": parse_whole_number,
    }
    raw = col("raw")
    typed_columns = {
        FIELD_TO_COLUMN[field]: (
            parsers[field](raw[field]) if field in parsers else raw[field]
        )
        for field in df.schema["raw"].dataType.names
    }
    parse_errors = [
        when(
            isnotnull(raw[field]) & isnull(FIELD_TO_COLUMN[field]), f"ill-typed {field}"
        )
        for field in parsers
    ]
    reason = coalesce("reason", nullif(concat_ws(", ", *parse_errors), lit("")))
    status = when(isnotnull("reason"), REJECTED).when(
        isnull("customer_id"), UNATTRIBUTED
    )
    return (
        df.withColumns(typed_columns)
        .withColumn("reason", reason)
        .withColumn("status", status.otherwise(OK))
    )
