"""Look up queries and their reference SQL by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

_QUERIES_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every subpackage, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules([str(_QUERIES_DIR)])
        if module_info.ispkg
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__package__}.{subpackage}")
            for subpackage in subpackages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_expected_sql(name: str) -> bool:
    return name in _read_sql_files()


def load_expected_sql(name: str) -> str:
    """Return the DuckDB statement in `<name>.sql`, with each `${other}` replaced by `<other>.sql` as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_expected_sql(match[1])})",
        _read_sql_files()[name],
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _QUERIES_DIR.glob("*/*.sql")
    }
