"""Shared types and helpers for column expressions."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrExpr = Column | str

# Reported amounts are exact decimals; their sums and differences use the maximum precision.
AMOUNT_TYPE = "decimal(28,6)"
TOTAL = "decimal(38,6)"


def to_column(expression: ColumnOrExpr) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def evaluate_once(expensive_expr: Column) -> Column:
    """Wrap an expression in a generator so that the optimizer does not inline it into every downstream filter."""
    return F.explode(F.array(expensive_expr))


def nested_literal(value: object, data_type: str) -> Column:
    """Build one constant from nested lists and dicts. Uses JSON because a plain literal costs a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sql_text(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring that column's case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
