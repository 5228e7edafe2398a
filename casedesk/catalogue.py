"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casedesk.analytics import queries as analytics
from casedesk.jobs import queries as jobs
from casedesk.models import queries as models
from casedesk.plans import queries as plans
from casedesk.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (jobs, plans, analytics, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
