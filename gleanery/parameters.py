"""Job settings from defaults, ``NAME=value`` files and direct overrides."""

from __future__ import annotations

import inspect
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from gleanery.storage import files

Result = TypeVar("Result")

_BOOLEAN_VALUES = {"true": True, "false": False}


class ParameterError(ValueError):
    """Raised when job settings are missing, unknown or invalid."""


def get_job_parameters(job: Callable[..., Any]) -> dict[str, inspect.Parameter]:
    """Return a job's parameters after the Spark session, keyed by upper-case name."""
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    return {parameter.name.upper(): parameter for parameter in parameters}


def parse_settings(lines: Iterable[str]) -> dict[str, str]:
    """Parse ``NAME=value`` lines, skipping blanks and ``#`` comments. Later lines take precedence."""
    settings = {}
    for line in map(str.strip, lines):
        if not line or line.startswith("#"):
            continue
        name, separator, value = (part.strip() for part in line.partition("="))
        if not name or not separator:
            raise ParameterError(f"expected NAME=value, not {line!r}")
        is_quoted = len(value) > 1 and value[0] == value[-1] and value[0] in "'\""
        settings[name.upper()] = value[1:-1] if is_quoted else value
    return settings


def bind_settings(job: Callable[..., Any], settings: dict[str, str]) -> dict[str, Any]:
    """Validate settings against a job's signature and convert them to the annotated types.

    Tuples are comma-separated, and dates use ISO format, such as ``2013-05-18``.
    """
    parameters = get_job_parameters(job)
    unknown = sorted(settings.keys() - parameters.keys())
    if unknown:
        raise ParameterError(
            f"unknown {', '.join(unknown)}; choose from {', '.join(parameters)}"
        )
    required = [
        name for name, param in parameters.items() if param.default is param.empty
    ]
    missing = [name for name in required if name not in settings]
    if missing:
        raise ParameterError(f"missing {', '.join(missing)}")
    return {
        parameters[name].name: _convert_setting(
            name, value, parameters[name].annotation
        )
        for name, value in settings.items()
    }


def run_with_settings(
    spark: SparkSession,
    job: Callable[..., Result],
    parameter_files: Sequence[str] = (),
    overrides: Sequence[str] = (),
) -> Result:
    """Run a job. Precedence is ``NAME=value`` overrides, then parameter files, then defaults."""
    lines = [
        line
        for path in parameter_files
        for line in files.read_text(spark, path).splitlines()
    ]
    return job(spark, **bind_settings(job, parse_settings([*lines, *overrides])))


def _convert_setting(name: str, value: str, annotation: Any) -> Any:
    # An optional setting is annotated as ``T | None``.
    target_type = next(iter(typing.get_args(annotation)), annotation)
    if not value:
        raise ParameterError(f"{name} has no value")
    if typing.get_origin(annotation) is tuple:
        return tuple(
            _convert_setting(name, item.strip(), target_type)
            for item in value.split(",")
        )
    try:
        if target_type is date:
            return date.fromisoformat(value)
        return (
            _BOOLEAN_VALUES[value.lower()]
            if target_type is bool
            else target_type(value)
        )
    except (KeyError, ValueError):
        raise ParameterError(
            f"{name} must be of type {target_type.__name__}, not {value!r}"
        ) from None
