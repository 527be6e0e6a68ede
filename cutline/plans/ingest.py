"""Ingestion jobs: load the raw log or spreadsheet exports into a table of cleaned invoice lines."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, localtimestamp

from cutline.operators.cleaning import clean_lines, prepare_lines
from cutline.session import cached
from cutline.sources import workbooks as sheets
from cutline.sources.parquet import read_parquet
from cutline.sources.schemas import INVOICE_LINES, conform
from cutline.store.tables import write_table, write_tables

CLEAN_LINES = "clean_lines"
QUARANTINE = "quarantine"
LOG = "invoice_lines"

logger = logging.getLogger(__name__)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the invoice log, validate its schema and prepare its lines for features and labels."""
    return prepare_lines(read_parquet(spark, log_path, INVOICE_LINES))


def clean_log(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Write the table ``clean_lines``, log how many lines had no customer, and read it back."""
    observation = Observation()
    raw_df = read_parquet(spark, log_path, INVOICE_LINES).observe(
        observation,
        count("*").alias("lines"),
        count_if(isnull("customer_id")).alias("dropped"),
    )
    cleaned_df = write_table(clean_lines(raw_df), output_dir, CLEAN_LINES)
    logger.info("%(dropped)d of %(lines)d lines had no customer", observation.get)
    return cleaned_df


def ingest_workbooks(
    spark: SparkSession, workbooks: DataFrame | str, output_dir: str
) -> DataFrame:
    """Write ``clean_lines`` and ``quarantine`` from a workbook table or a folder of xlsx files."""
    if isinstance(workbooks, str):
        decoded_df = sheets.decode_workbook_folder(spark, workbooks)
    else:
        decoded_df = sheets.decode_workbooks(workbooks)
    with cached(decoded_df):
        tables = {
            CLEAN_LINES: sheets.get_valid_lines(decoded_df),
            QUARANTINE: sheets.get_quarantined_rows(decoded_df),
        }
        return write_tables(tables, output_dir)[CLEAN_LINES]


def import_workbooks(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Convert a folder of xlsx files to an invoice log in the standard schema and return its path."""
    lines = ingest_workbooks(spark, input_dir, output_dir).withColumns(
        {
            "line_id": col("workbook_id") * sheets.MAX_ROWS_PER_SHEET + col("row_no"),
            "loaded_ts": localtimestamp(),
        }
    )
    write_table(conform(lines, INVOICE_LINES, input_dir), output_dir, LOG)
    return f"{output_dir}/{LOG}"
