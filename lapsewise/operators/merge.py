"""Merging re-exported orders into the transactions table.

Export files apply in order of arrival (``received_at``, then ``file_name``).
An order that appears in any applied file is replaced as a whole: the result
holds exactly that order's accepted lines from the *last* file containing it,
and none of its earlier lines. Every other row stays as it is.

Plan: the winning file per order is a ``groupBy(Order_ID)`` over the accepted
rows (combined map-side), joined back to them; existing rows of replaced orders
are removed with a left anti-join, which keeps rows whose Order_ID is NULL.
No step collects data to the driver, and applying the same files again gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.sources.tables import TRANSACTION_NAMES


def latest_order_rows(accepted: DataFrame, manifest: DataFrame) -> DataFrame:
    """Accepted rows of each Order_ID from the last file (by arrival) that contains it."""
    ranked = accepted.join(manifest.select("file_name", "received_at"), "file_name")
    key = F.struct("received_at", "file_name")
    winner = ranked.groupBy("Order_ID").agg(F.max(key).alias("_win"))
    return (ranked.join(winner, "Order_ID")
            .where(key == F.col("_win"))
            .select(*TRANSACTION_NAMES))


def upsert_orders(transactions: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace every order present in ``replacements`` by its rows there."""
    replaced = replacements.select("Order_ID").distinct()
    kept = transactions.join(replaced, "Order_ID", "left_anti").select(*TRANSACTION_NAMES)
    return kept.unionByName(replacements.select(*TRANSACTION_NAMES))
