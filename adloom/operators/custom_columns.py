"""Client-defined SQL columns, restricted to deterministic expressions over the current row."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Expression types that Spark considers deterministic but that depend on other tables, session state or user code.
_DISALLOWED_EXPRESSION_PATTERN = re.compile(
    r"Subquery|ListQuery|^Exists$|UDF|SQL\w*Function|Reflect|^Current|^Now$|^LocalTimestamp$|VariableRef|Version"
)


def with_custom_columns(
    df: DataFrame, expressions: Mapping[str, str], allowed_columns: Collection[str]
) -> DataFrame:
    """Append columns given as deterministic, row-wise SQL over the ``visible`` columns; refuse anything else."""
    for sql in expressions.values():
        if error := _get_expression_error(df, sql, allowed_columns):
            raise ValueError(
                f"a custom column may only compute a value from its own row, but {sql!r} {error}"
            )
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def _get_expression_error(
    df: DataFrame, sql: str, allowed_columns: Collection[str]
) -> str | None:
    """Return the validation error, if any. Uses the analyzed plan so aliases and wildcards cannot bypass validation."""
    if "${" in sql:
        return "substitutes a variable"
    plan = df.select(expr(sql))._jdf.queryExecution().analyzed()
    if plan.nodeName() != "Project" or not plan.child().equals(
        df._jdf.queryExecution().analyzed()
    ):
        return "combines rows, makes rows or reads file metadata"
    for expression in _walk_expressions(plan.projectList()):
        node_name = expression.nodeName()
        if (
            node_name == "AttributeReference"
            and expression.name() not in allowed_columns
        ):
            return f"reads the undeclared column {expression.name()}"
        if not expression.deterministic() or _DISALLOWED_EXPRESSION_PATTERN.search(
            node_name
        ):
            return "depends on something outside it"
    return None


def _walk_expressions(expressions: JavaObject) -> Iterator[JavaObject]:
    for index in range(expressions.size()):
        yield (expression := expressions.apply(index))
        yield from _walk_expressions(expression.children())
