"""Export ingest as a stream of arriving export files.

Lines of export files (file_name, line_no, line) arrive as Parquet files in a
landing folder, files in arrival order and possibly split over several
micro-batches, so a file's header can arrive in an earlier batch than its data
lines. Each micro-batch:

1. adds the headers it carries to the set of known headers (one row per file),
   which every batch writes whole so the next batch reads one small folder;
2. validates its data lines -- and lines held back earlier -- through the
   headers known so far, exactly as the batch ingest does;
3. writes accepted rows and quarantined lines in one pass, to a folder each, and
   holds back lines whose header has not arrived yet.

Outputs go through :class:`lapsewise.streaming.outputs.BatchOutputs`, so with
the stream checkpoint a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.sources import exports as X
from lapsewise.sources.tables import TRANSACTION_NAMES, TRANSACTION_SCHEMA
from lapsewise.streaming.outputs import BatchOutputs

LINE_SCHEMA = "file_name string, line_no bigint, line string"
_HEADER_SCHEMA = "file_name string, line_no bigint, line string"
_CHECKED_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA.fields) + ", reason string, line string, rejected boolean"


def run_stream_ingest(spark: SparkSession, landing_dir: str, state_dir: str,
                      files_per_batch: int = 1, manifest: DataFrame | None = None,
                      after_write=None) -> None:
    """Drain the export-line files available now through validation and quarantine.

    ``after_write(batch_id)`` runs after a batch's outputs are committed and before
    Spark records the batch as done (used to test stops at the worst moment).
    """
    outputs = BatchOutputs(spark, f"{state_dir}/outputs")
    stream = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    listed = manifest.select("file_name") if manifest is not None else None

    def sink(batch: DataFrame, batch_id: int) -> None:
        if listed is not None:
            batch = batch.join(F.broadcast(listed), "file_name", "left_semi")
        # The stream's own session plans without sizes and cuts every shuffle into all its partitions.
        # Stored rows are planned by their real size.
        arrived = spark.read.schema(LINE_SCHEMA).parquet(outputs.store(batch_id, "arrived", batch))
        # Headers seen so far and lines still waiting for theirs are cumulative
        # outputs: each batch writes the whole (small) set, the next reads the last one.
        known = outputs.latest("header_set", _HEADER_SCHEMA, before=batch_id)
        held = outputs.latest("held", LINE_SCHEMA, before=batch_id)
        paths = {"header_set": outputs.store(batch_id, "header_set", known.unionByName(
            arrived.where(F.col("line_no") == 1)).dropDuplicates(["file_name", "line_no"]))}
        headers = spark.read.schema(_HEADER_SCHEMA).parquet(paths["header_set"])
        lines = arrived.where(F.col("line_no") != 1).unionByName(held)
        checked = X.validate(lines.join(headers, "file_name", "left_semi"), headers=headers)
        # One pass parses the lines and writes accepted and rejected ones to folders of their own.
        paths["accepted"] = paths["rejected"] = outputs.store(batch_id, "checked", checked.select(
            "file_name", "line_no", *TRANSACTION_NAMES, "reason",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            F.col("reason").isNotNull().alias("rejected")), ("rejected",))
        paths["held"] = outputs.store(batch_id, "held", lines.join(headers, "file_name", "left_anti"))
        outputs.commit(batch_id, paths)
        if after_write is not None:
            after_write(batch_id)

    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _checked_lines(spark: SparkSession, state_dir: str, rejected: bool) -> DataFrame:
    """Lines of one outcome. Folders without ``rejected``, as earlier versions wrote them, hold a single outcome."""
    name = "rejected" if rejected else "accepted"
    return BatchOutputs(spark, f"{state_dir}/outputs").read(name, _CHECKED_SCHEMA).where(
        F.coalesce("rejected", F.lit(rejected)) == rejected)


def streamed_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Accepted rows written by the stream so far."""
    return _checked_lines(spark, state_dir, False).select("file_name", "line_no", *TRANSACTION_NAMES)


def streamed_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Quarantined lines written by the stream so far."""
    return _checked_lines(spark, state_dir, True).select("file_name", "line_no", "reason", "line")
