"""Running a function over the Arrow batches of a DataFrame of texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Rows handed to Python at once: texts differ in length by orders of magnitude, so few at a time.
ROWS_PER_BATCH = 512


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it."""
    root, environment = str(Path(__file__).parents[2]), spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))


def prepare_workers(spark: SparkSession, rows: int = ROWS_PER_BATCH) -> None:
    """Hand Python few texts at a time, and let its workers import this package."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    share_package(spark)


def map_batches(df: DataFrame, schema: str, function: Callable[[dict[str, list]], dict[str, Iterable]]) -> DataFrame:
    """Apply ``function`` to every Arrow batch, given and returning columns by name.

    ``schema`` is the DDL of the result.  Integer columns may be returned as
    numpy arrays; anything Arrow can convert is accepted.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    prepare_workers(df.sparkSession)
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function({name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)})
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)
