"""Parse JSON paths and map them to table and column names."""

from __future__ import annotations

import re
from collections.abc import Iterable

# A path is a sequence of object keys; an ARRAY_WILDCARD segment matches every array element.
Path = tuple[str | None, ...]
ARRAY_WILDCARD = None

LEVEL_SEPARATOR = "__"


def parse_path(text: str) -> Path:
    """Parse a path expression such as 'passengers[].bags[].kg'."""
    return tuple(
        ARRAY_WILDCARD if segment == "[]" else segment
        for segment in re.findall(r"\[\]|[^.\[]+", text)
    )


def snake_case(key: str) -> str:
    """Convert a JSON key to snake case: 'Trip_Dropoff_DateTime' becomes 'trip_dropoff_date_time'.

    The result never has leading or consecutive underscores, which are reserved for the loader's
    metadata columns and for nesting.
    """
    separated = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", key)
    return "_".join(re.findall(r"[A-Za-z0-9]+", separated)).lower() or "field"


def flat_name(keys: Iterable[str]) -> str:
    """Join nested keys into a flattened name such as 'coordinates__start__lon'."""
    return LEVEL_SEPARATOR.join(map(snake_case, keys))


def split_at_last_list(path: Path) -> tuple[Path, Path]:
    """Split a path into the path of its innermost array element and the remaining keys."""
    depth = max(
        (index + 1 for index, segment in enumerate(path) if segment is ARRAY_WILDCARD),
        default=0,
    )
    return path[:depth], path[depth:]
