"""Typed readers for the marketplace tables.

Tables are Parquet folders or files named after the table inside a data folder:
``<data_dir>/<name>.parquet``. Readers select the declared columns in a fixed
order and cast them to the declared types, so later operators can rely on names
and types whatever the physical file holds. Because the projection is declared
up front, Catalyst prunes unread columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 18 transaction columns and their types, in export order.
TRANSACTION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Order_ID", T.StringType()),
    ("Date", T.TimestampNTZType()),
    ("Customer_ID", T.StringType()),
    ("Age", T.IntegerType()),
    ("Gender", T.StringType()),
    ("City", T.StringType()),
    ("Product_Category", T.StringType()),
    ("Unit_Price", T.DoubleType()),
    ("Quantity", T.IntegerType()),
    ("Discount_Amount", T.DoubleType()),
    ("Total_Amount", T.DoubleType()),
    ("Payment_Method", T.StringType()),
    ("Device_Type", T.StringType()),
    ("Session_Duration_Minutes", T.DoubleType()),
    ("Pages_Viewed", T.IntegerType()),
    ("Is_Returning_Customer", T.BooleanType()),
    ("Delivery_Time_Days", T.IntegerType()),
    ("Customer_Rating", T.IntegerType()),
]
TRANSACTION_NAMES = [name for name, _ in TRANSACTION_COLUMNS]
TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_COLUMNS])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_transactions(df: DataFrame) -> DataFrame:
    """Select the 18 transaction columns with their declared types.

    A floating-point NaN is a missing value in an order export, so it becomes NULL;
    a DATE column is widened to a zone-less timestamp at midnight.
    """
    cols = []
    for name, dtype in TRANSACTION_COLUMNS:
        c = F.col(name)
        if isinstance(dtype, T.DoubleType):
            c = c.cast("double")
            c = F.when(~F.isnan(c), c)
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line table: one row per order line, 18 typed columns."""
    return conform_transactions(read_table(spark, data_dir, "transactions"))


def order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV export lines: file_name, line_no, line."""
    return read_table(spark, data_dir, "order_exports").select(
        F.col("file_name").cast("string"), F.col("line_no").cast("bigint"),
        F.col("line").cast("string"))


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of export files: file_name, received_at, declared_rows, sender."""
    return read_table(spark, data_dir, "export_files").select(
        F.col("file_name").cast("string"), F.col("received_at").cast("timestamp_ntz"),
        F.col("declared_rows").cast("bigint"), F.col("sender").cast("string"))


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring runs of churn models with their hyperparameters, cutoff and horizon."""
    return read_table(spark, data_dir, "model_runs").select(
        F.col("run_id").cast("bigint"), F.col("model_family").cast("string"), "params",
        F.col("cutoff").cast("timestamp_ntz"), F.col("horizon_days").cast("int"),
        F.col("trained_at").cast("timestamp_ntz"), F.col("note").cast("string"))


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-least-once log of churn scores written by scoring runs."""
    return read_table(spark, data_dir, "score_log").select(
        F.col("score_id").cast("bigint"), F.col("run_id").cast("bigint"),
        F.col("Customer_ID").cast("string"), F.col("logged_at").cast("timestamp_ntz"),
        F.col("score").cast("double"))
