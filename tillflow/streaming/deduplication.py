"""Streaming deduplication that handles arbitrarily late and heavily repeated rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per ``key``, the first time it is seen. Only the keys are kept in state.

    Unlike the batch version, streaming ``dropDuplicates`` has no partial aggregation before the shuffle, so a hot
    key would send all its duplicates to one task. To limit this skew, each Arrow batch is deduplicated first.
    """
    key_cols = list(key)

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.Table.from_batches(
                [batch.select(key_cols)]
            ).append_column("_row", [np.arange(len(batch))])
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(key_cols)


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``delivery_id``."""
    return deduplicate_by_key(feed, ["delivery_id"])
