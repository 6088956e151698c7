"""Running totals over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    order_col: str,
    block_id: Column,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace each measure with its inclusive cumulative sum within the group, ordered by ``order_col``.

    ``order_col`` must be non-null. ``block_id`` splits it into ranges and must be non-decreasing in it. Sums
    are computed within each block and offset by the total of the preceding blocks, so a task sorts either
    the rows of one block or one row per block. Other columns pass through. ``df`` is scanned twice.
    """
    with_block_df = df.withColumn("_block", block_id)
    preceding_blocks_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = with_block_df.groupBy(*by, "_block").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = offsets_df.withColumns(
        {name: F.sum(name).over(preceding_blocks_window) for name in measures}
    )
    # Offset rows have a null order column, so they sort before the data rows of their block.
    block_window = Window.partitionBy(*by, "_block").orderBy(
        F.asc_nulls_first(order_col)
    )
    return (
        with_block_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(block_window) for name in measures})
        .filter(F.col(order_col).isNotNull())
        .drop("_block")
    )
