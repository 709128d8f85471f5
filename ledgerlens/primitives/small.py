"""Create small DataFrames from local Python data."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.schema import Columns, to_ddl


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: Columns
) -> DataFrame:
    """Create a small DataFrame that has size statistics and does not expose its values in query plans."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(to_ddl(schema))
    )


def to_arrow_table(rows: Iterable[Sequence | Mapping], schema: Columns) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )
