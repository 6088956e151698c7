"""Build small DataFrames from driver-side values, such as model parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Like ``createDataFrame``, but embeds the rows in the query plan as literals, so no Python worker is needed."""
    fields = StructType.fromDDL(schema).fields

    def to_struct(row: Sequence):
        return F.struct(
            *(
                F.lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, fields, strict=True)
            )
        )

    structs = [to_struct(row) for row in rows or [[None] * len(fields)]]
    return spark.range(1 if rows else 0, numPartitions=1).select(
        F.inline(F.array(*structs))
    )
