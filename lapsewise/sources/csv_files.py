"""Reading transaction CSV files from storage.

Each file names the transaction columns in its header, in any order, so the files are
read as text lines and every line is parsed through its own file's header: the file's first
line, if it names any of the 18 columns (a byte-order mark and a trailing carriage return are
dropped). Where it comes again, as in files joined end to end, it is no data line. Further columns
are ignored and missing ones are NULL. Fields use the same rules as landed exports:
null tokens become NULL and a field that does not parse as its column's type
becomes NULL. Lines whose field count differs from the header's, and lines of files
without a header, are skipped; :func:`skipped_csv_lines` counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.parsing import split_fields, strip_bom, strip_line_end
from lapsewise.sources.exports import typed_fields
from lapsewise.sources.tables import TRANSACTION_NAMES


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines with their fields, and the header of their file where it has one."""
    text = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("_metadata.file_block_start").alias("_start"),
                                        strip_bom(strip_line_end(F.col("value"))).alias("_text"))
    # One task reads the block at a file's start from its first line on, so that line has the smallest id.
    first = text.where(F.col("_start") == 0).select("file_name", "_text", F.monotonically_increasing_id().alias("_id"))
    names = F.array(*[F.lit(n) for n in TRANSACTION_NAMES])
    headers = first.groupBy("file_name").agg(F.min_by("_text", "_id").alias("_first")).withColumn(
        "_header", split_fields(F.col("_first"))).where(F.arrays_overlap("_header", names)).withColumn(
        "_places", F.transform(names, lambda n: F.array_position("_header", n).cast("int")))
    lines = text.where(F.col("_text") != "").join(headers, "file_name", "left").where(~F.col("_text").eqNullSafe(F.col("_first")))
    return lines.withColumn("_fields", split_fields(F.col("_text"))).withColumn(
        "_readable", F.coalesce(F.size("_fields") == F.size("_header"), F.lit(False)))


def read_transactions_csv(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Typed order lines from the CSV files at ``path`` (a file, folder or glob)."""
    out = typed_fields(_read_lines(spark, path).where("_readable"), ["file_name"]).drop("parse_errors")
    return out if with_file else out.drop("file_name")


def skipped_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, lines, skipped) per file: data lines, and those that cannot be read by its header."""
    return _read_lines(spark, path).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("_readable")).alias("skipped"))
