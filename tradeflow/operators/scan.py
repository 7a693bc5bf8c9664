"""Running totals and running maxima per key without a per-key hot task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task; one market may hold a third of all rows. Here the ordered rows of a
key are cut into blocks: each (key, block) is scanned by its own window, the
block totals form a much smaller table whose prefix per key is taken by a
second window, and one equi-join on (key, block) adds the earlier blocks'
total back. Work per task is bounded by the block size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max}


def running_aggregate(df: DataFrame, keys: Sequence[str], order: str, value: str,
                      out: str, block: Column, how: str = "sum",
                      inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum or max of ``value`` over the key's rows ordered by
    ``order`` up to this row (``inclusive``) or strictly before it.

    ``block`` must be non-decreasing in ``order`` within a key (for example
    the day of a timestamp or poll_id divided by a constant). ``order`` must be
    unique within a key. As with SQL window aggregates, the result is null
    when no non-null value precedes (or is) the row.
    """
    agg = _AGGS[how]
    keys = list(keys)
    blocked = df.withColumn("_blk", block)
    per_block = Window.partitionBy(*keys, "_blk")
    in_block = per_block.orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                     0 if inclusive else -1)
    # One window operator gives both the in-block prefix and the block total.
    blocked = (blocked.withColumn("_in", agg(value).over(in_block))
               .withColumn("_bt", agg(value).over(per_block)))
    totals = blocked.groupBy(*keys, "_blk").agg(F.first("_bt").alias("_bt"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_blk").alias("_k_blk"),
                           agg("_bt").over(earlier).alias("_before"))
    # Null-safe keys keep both sides of the join on the same (reused) shuffle.
    cond = [blocked[k].eqNullSafe(totals[f"_k_{k}"]) for k in keys]
    cond.append(blocked["_blk"].eqNullSafe(totals["_k_blk"]))
    joined = blocked.join(totals, on=cond, how="inner")
    if how == "sum":
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
        combined = F.when(F.col("_before").isNotNull() | F.col("_in").isNotNull(), total)
    else:
        combined = F.greatest(F.col("_before"), F.col("_in"))
    drop = ["_blk", "_in", "_bt", "_before", "_k_blk"] + [f"_k_{k}" for k in keys]
    return joined.withColumn(out, combined).drop(*drop)
