"""Discovery of built-in jobs and parsing of their options."""

from collections.abc import Callable, Mapping
from datetime import date
from importlib import import_module
from inspect import Parameter, getmembers, isfunction, signature
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from rostermart import plans
from rostermart.measures.catalog import find_measure
from rostermart.measures.evaluation import Measure
from rostermart.operators.joins import Bounds

Job = Callable[..., DataFrame]

# Option parsers keyed by type annotation. Lists are comma-separated.
_OPTION_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    tuple[str, ...]: lambda text: tuple(text.split(",")),
    tuple[int, ...]: lambda text: tuple(map(int, text.split(","))),
    Measure: find_measure,
    Bounds: str,
}


def find_jobs() -> dict[str, Job]:
    """Return this package's jobs by name: public functions that take `spark` and `data_dir` and return a DataFrame."""
    modules = (
        import_module(module_info.name)
        for module_info in walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: job for module in modules for name, job in getmembers(module, _is_job)
    }


def get_job_options(job: Job) -> dict[str, Parameter]:
    """Return the parameters that a job takes after `spark` and `data_dir`."""
    return dict(list(signature(job).parameters.items())[2:])


def parse_options(job: Job, raw_options: Mapping[str, str]) -> dict[str, object]:
    """Parse string options into typed keyword arguments for a job."""
    options = get_job_options(job)
    if unknown := sorted(set(raw_options) - set(options)):
        raise ValueError(
            f"{job.__name__} has no option {unknown[0]!r}; it has {list(options)}"
        )
    return {
        name: _OPTION_PARSERS[options[name].annotation](text)
        for name, text in raw_options.items()
    }


def _is_job(member: object) -> bool:
    if not isfunction(member) or member.__name__.startswith("_"):
        return False
    sig = signature(member)
    return (
        list(sig.parameters)[:2] == ["spark", "data_dir"]
        and sig.return_annotation is DataFrame
    )
