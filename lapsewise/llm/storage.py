"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.session import new_run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared storage and read it back.

    This cuts the lineage: a lost executor costs its running tasks only, and every later
    use reads just the columns it needs.
    """
    path = f"{new_run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents_of(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The key and the text alone, as ``doc_id`` and ``text``; other columns cannot clash then."""
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
