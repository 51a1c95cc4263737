"""Registry of all named queries, keyed by `module.function`."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import (
    evaluation,
    features,
    operations,
    rules,
    state,
    streams,
    training,
)

QUERIES: Mapping[str, Callable[[SparkSession, str], DataFrame]] = {
    f"{module.__name__.rpartition('.')[2]}.{name}": function
    for module in (features, state, operations, rules, evaluation, training, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
