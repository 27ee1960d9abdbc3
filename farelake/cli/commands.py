"""The subcommand decorator and shared CLI helpers."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from farelake.plans.build import DEFAULT_SOURCE_NAMESPACE
from farelake.tables.warehouse import Warehouse

MODEL_NAMESPACE = "models"
MAX_DISPLAY_ROWS = 200

Option = tuple[tuple[str, ...], dict[str, Any]]
Handler = Callable[[Warehouse, Namespace], None]


class JobFailed(RuntimeError):
    """Raised when a job runs to completion with partial failures."""


@dataclass(frozen=True)
class Command:
    """A subcommand handler with its options and default namespace."""

    run: Handler
    options: tuple[Option, ...]
    namespace: str

    @property
    def name(self) -> str:
        """The subcommand name: the handler's name in kebab-case."""
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        """The help text, taken from the handler's docstring."""
        return self.run.__doc__


def option(*flags: str, **kwargs: Any) -> Option:
    """Capture the arguments for one `add_argument` call."""
    return flags, kwargs


def command(
    *options: Option, namespace: str = DEFAULT_SOURCE_NAMESPACE
) -> Callable[[Handler], Command]:
    """Declare a function as a subcommand."""
    return lambda handler: Command(handler, options, namespace)


def assignment(text: str) -> tuple[str, str]:
    """Parse an argument of the form NAME=VALUE."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def show(report: DataFrame) -> None:
    """Print the first `MAX_DISPLAY_ROWS` rows of a report."""
    report.show(MAX_DISPLAY_ROWS, truncate=False)


def fail_if_any(failures: DataFrame, description: str) -> None:
    """Raise `JobFailed` if `failures` contains any rows."""
    if count := failures.count():
        raise JobFailed(f"{count} {description}")
