"""Batch several runs of one algorithm as columns of a single vertex table.

Runs that differ only in a parameter, such as a landmark or a quarter, then share every join and
shuffle. Parameters are processed in batches of bounded size, so rows stay narrow regardless of
the number of parameters.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

LANES = 16


def param_column_names(parameters: Iterable) -> dict[str, Any]:
    """Map a generated column name to each parameter."""
    return {f"lane_{index}": parameter for index, parameter in enumerate(parameters)}


def unpivot_param_columns(
    wide_df: DataFrame, param_columns: Mapping[str, Any], key: str, value: str
) -> DataFrame:
    """Unpivot ``(id, *param_columns)`` to ``(key, id, value)``, where ``key`` is the parameter."""
    structs = [
        struct(lit(p).alias(key), col(name).alias(value))
        for name, p in param_columns.items()
    ]
    return wide_df.select("id", inline(array(*structs))).select(key, "id", value)


def run_in_param_batches(
    parameters: DataFrame,
    run: Callable[[dict[str, Any]], DataFrame],
    key: str,
    value: str,
) -> DataFrame:
    """Call ``run`` on batches of a one-column table and union the results as ``(key, id, value)``."""
    param_values = (row[0] for row in parameters.toLocalIterator())
    results = []
    while param_columns := param_column_names(islice(param_values, LANES)):
        results.append(
            unpivot_param_columns(run(param_columns), param_columns, key, value)
        )
    if not results:
        # With no parameters, run with a placeholder to get the schema of the empty result.
        param_columns = param_column_names([None])
        results.append(
            unpivot_param_columns(run(param_columns), param_columns, key, value).limit(
                0
            )
        )
    result_df = reduce(DataFrame.union, results)
    return result_df.withColumn(key, col(key).cast(parameters.schema[0].dataType))
