"""Helpers for running NumPy code over Arrow batches on executors."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_PARAMETER_ROWS = 1_000_000


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed.

    Code that runs in tasks must import those functions by name rather than importing the module.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_group_chunks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func(key, chunk)`` to chunks of each group within the existing partitions.

    Unlike a grouped map, this neither shuffles nor loads a whole group: a chunk is at most one
    Arrow batch. ``func`` returns the columns of ``schema``, and the key columns are added to its
    output. Keys must be non-null.
    """
    output_schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = (pc.run_end_encode(batch[key]).run_ends for key in keys)
            boundaries = np.unique(np.concatenate([[0], *run_ends]))
            for start, end in zip(boundaries, boundaries[1:]):
                key = tuple(batch[name][start].as_py() for name in keys)
                columns = func(key, batch.slice(start, end - start))
                num_rows = len(next(iter(columns.values())))
                columns |= {
                    name: pa.repeat(batch[name][start], num_rows) for name in keys
                }
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.sortWithinPartitions(*keys).mapInArrow(map_batches, output_schema)


def collect_parameters(df: DataFrame, limit: int = MAX_PARAMETER_ROWS) -> pd.DataFrame:
    """Collect model parameters for broadcasting, raising if there are more than ``limit`` rows."""
    parameters = df.limit(limit + 1).toArrow()
    if parameters.num_rows > limit:
        raise ValueError(f"the model has more than {limit} rows of parameters")
    return parameters.to_pandas()
