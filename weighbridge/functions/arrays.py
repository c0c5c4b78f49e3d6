"""Array helpers for applying the same logic to many columns of a wide report."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, from_json, get, lit


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{column.replace('`', '``')}`"


def packed(columns: Iterable[str]) -> Column:
    """Combine the given columns into a single array column."""
    return F.expr(f"array({', '.join(map(quoted, columns))})")


def name_at(names: Iterable[str], index: Column) -> Column:
    """Look up a name by zero-based index. Group by the index first, as integers are cheaper grouping keys."""
    return get(from_json(lit(json.dumps(list(names))), "array<string>"), index)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that predicate pushdown does not inline it into each filter."""
    return explode(array(expr))
