"""Registry of the jobs that run on a data directory's standard tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewguard.plans.blocklist import queries as blocklist
from viewguard.plans.detection import queries as detection
from viewguard.plans.items import queries as items
from viewguard.plans.loads import queries as loads
from viewguard.plans.models import queries as models
from viewguard.plans.rings import queries as rings
from viewguard.plans.traffic import queries as traffic
from viewguard.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        detection,
        blocklist,
        items,
        traffic,
        rings,
        models,
        loads,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
