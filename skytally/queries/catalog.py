"""Registry of query entry points."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally.queries import feed, health, learning, live, questions, traffic, upkeep

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (feed, questions, upkeep, health, traffic, live, learning)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
