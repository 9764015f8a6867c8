"""Job registry and loader for the reference SQL that defines each job's expected result."""

import inspect
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from liftboard.plans.dashboard import jobs as dashboard
from liftboard.plans.loading import jobs as loading
from liftboard.plans.models import jobs as models
from liftboard.plans.models import refresh
from liftboard.plans.people import jobs as people
from liftboard.plans.planning import jobs as planning
from liftboard.plans.prediction import jobs as prediction
from liftboard.plans.quality import jobs as quality
from liftboard.plans.readout import jobs as readout
from liftboard.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        loading,
        models,
        refresh,
        quality,
        planning,
        readout,
        dashboard,
        people,
        prediction,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load a DuckDB query over the input tables, inlining each ``${ref}`` as a subquery from the file of that name."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql(ref)})" for ref in template.get_identifiers()}
    )
