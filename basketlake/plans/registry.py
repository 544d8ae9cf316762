"""Registry for looking up and running plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlake.plans import (
    analysis,
    arrivals,
    composition,
    estimates,
    landing,
    quality,
    quotes,
    refining,
    relations,
    series,
    tables,
)
from basketlake.sources.folders import write_report

_MODULES = (
    landing,
    refining,
    arrivals,
    tables,
    analysis,
    series,
    composition,
    quality,
    relations,
    estimates,
    quotes,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}


def run_plan(spark: SparkSession, name: str, data_dir: str, reports: str) -> DataFrame:
    """Run a registered plan on the tables in ``data_dir`` and write to ``<reports>/<name>``."""
    if name not in PLANS:
        raise ValueError(
            f"There is no plan {name!r}; choose from {', '.join(sorted(PLANS))}"
        )
    return write_report(PLANS[name](spark, data_dir), reports, name)
