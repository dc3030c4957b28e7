"""Discover the jobs in :mod:`rosterflow.plans` and parse their options for the CLI."""

import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from rosterflow import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all public functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and has_job_params
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def describe(job: Job) -> str:
    """Build a job's help text from its docstring and its options with their defaults."""
    parameters = inspect.signature(job).parameters
    options = [
        f"  {name} (default: {parameters[name].default})"
        for name in _get_option_parsers(job)
    ]
    return "\n".join(
        [inspect.getdoc(job), "", "Options for --set:", *(options or ["  none"])]
    )


def parse_options(job: Job, raw_options: Mapping[str, str]) -> dict[str, object]:
    """Parse option strings into the types of the job's optional parameters."""
    parsers = _get_option_parsers(job)
    unknown = sorted(raw_options.keys() - parsers.keys())
    if unknown:
        raise ValueError(
            f"{job.__name__} has no option {unknown[0]}; it takes: {', '.join(parsers) or 'none'}."
        )
    return {name: parsers[name](text) for name, text in raw_options.items()}


def _get_option_parsers(job: Job) -> dict[str, Callable[[str], object]]:
    parsers_by_type = {str: str, int: int, float: float, bool: _flag} | {
        param_type: param_type.fromisoformat for param_type in (date, datetime)
    }
    return {
        name: parsers_by_type[param_type]
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
        for param_type in typing.get_args(parameter.annotation)
        or [parameter.annotation]
        if param_type in parsers_by_type
    }


def _flag(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"Expected true or false, got {text!r}.")
    return text == "true"
