"""Stable consecutive keys for new dimension members.

The rows to number are first checkpointed, so every later step reads the same
rows and a recomputed task cannot change a key; the numbered rows are
checkpointed too, so lookups read a materialised table. A modest number of rows (the
usual weekly case) is numbered with ``row_number`` per group. A large number,
as in a first backfill, is numbered without funnelling rows through one task:
rows are range-partitioned on the ordering, numbered inside each partition and
shifted by the number of rows of earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapstar.session import reliable_checkpoint


def _with_base(spans: DataFrame, group_cols: list[str], start_after: DataFrame | int) -> DataFrame:
    if isinstance(start_after, DataFrame):
        # One base per group: as many rows as there are groups.
        spans = spans.join(F.broadcast(start_after), group_cols, "left")
        return spans.withColumn("_seq_base", F.coalesce(F.col("base"), F.lit(0)).cast("long")).drop("base")
    return spans.withColumn("_seq_base", F.lit(int(start_after)).cast("long"))


def sequence_keys(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    group_col: str | None = None,
    start_after: DataFrame | int = 0,
) -> DataFrame:
    """Add ``key_col`` numbering the rows 1, 2, ... in ``order_cols`` order.

    With ``group_col`` every group has its own sequence. ``start_after`` holds
    the largest key already given: a DataFrame of (``group_col``, ``base``)
    rows, one per group, or one number for all; numbering continues after it.
    The ordering columns must identify a row within its group.
    """
    group_cols = [group_col] if group_col else []
    ordering = group_cols + list(order_cols)
    rows = reliable_checkpoint(df)
    if rows.isEmpty():  # most weeks bring no new member
        return rows.withColumn(key_col, F.lit(None).cast("long"))
    tagged = (
        rows.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_pos", F.monotonically_increasing_id())
    )
    tagged = reliable_checkpoint(tagged)
    # One row per (group, partition): bounded by groups x partitions.
    spans = tagged.groupBy(*group_cols, "_seq_part").agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_pos").alias("_seq_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_seq_before", F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)))
    spans = _with_base(spans, group_cols, start_after)
    keyed = tagged.join(F.broadcast(spans), group_cols + ["_seq_part"])
    keyed = keyed.withColumn(
        key_col,
        (F.col("_seq_base") + F.col("_seq_before") + F.col("_seq_pos") - F.col("_seq_first") + 1).cast("long"),
    ).drop("_seq_part", "_seq_pos", "_seq_n", "_seq_first", "_seq_before", "_seq_base")
    return reliable_checkpoint(keyed)
