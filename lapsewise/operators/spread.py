"""Joins in which one key may own most of the rows.

A plain join sends all rows of a key to one task. Here each row of the large side also gets one of
:data:`PARTS` part numbers, and the small side, with at most one row per key, is repeated for just
the parts that the key has. A heavy key is then spread over many tasks, while a key with few rows
is hardly repeated. The parts of a key are one small set, gathered with a combining aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 128


def spread_join(many: DataFrame, one: DataFrame, keys: Sequence[str], parts: int = PARTS) -> DataFrame:
    """Inner join of ``many`` with ``one``, which has at most one row per key.

    Rows of ``many`` are dealt to parts by a hash of all their columns, so ``many`` may be computed twice.
    """
    keys = list(keys)
    dealt = many.withColumn("_part", F.pmod(F.xxhash64(*many.columns), F.lit(parts)).cast("int"))
    present = dealt.groupBy(*keys).agg(F.collect_set("_part").alias("_parts"))
    repeated = one.join(present, keys).withColumn("_part", F.explode("_parts")).drop("_parts")
    return dealt.join(repeated, [*keys, "_part"]).drop("_part")
