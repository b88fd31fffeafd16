"""Helpers shared by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewise.session import storage_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used when several results branch off the same expensive intermediate (for
    example scored rows feeding curves, thresholds and segment metrics): the
    branches then read the checkpoint instead of re-running the whole plan, and a
    lost executor re-reads files instead of recomputing from the source tables.
    """
    storage_root(df.sparkSession)  # makes sure a checkpoint folder is configured
    return df.checkpoint(eager=True)
