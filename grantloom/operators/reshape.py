"""Unions, pivots, unpivots and aggregation of wide columns into tag lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType

from grantloom.errors import SchemaError
from grantloom.functions.names import column, quote_identifiers
from grantloom.functions.text import format_list
from grantloom.operators import columns
from grantloom.operators.grouping import deduplicate_rows


def stack(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls.

    Numeric types are widened. Any other type mismatch raises ``SchemaError`` up front, since Spark
    would cast strings to numbers and fail partway through the job.
    """
    types_by_column: dict[str, set[str]] = {}
    for field in (field for table in tables for field in table.schema):
        column_types = types_by_column.setdefault(field.name, set())
        if not isinstance(field.dataType, NullType):
            is_numeric = isinstance(field.dataType, NumericType)
            column_types.add("number" if is_numeric else field.dataType.simpleString())
    columns.require_distinct_names(types_by_column)
    type_conflicts = {
        name: sorted(column_types)
        for name, column_types in types_by_column.items()
        if len(column_types) > 1
    }
    if type_conflicts:
        raise SchemaError(f"the tables disagree on the types of {type_conflicts}")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def stack_distinct(tables: Sequence[DataFrame], position: str) -> DataFrame:
    """Union overlapping extracts and deduplicate them, keeping the first occurrence of each row.

    Earlier tables take precedence, then lower values of ``position`` within a table.
    """
    indexed_tables = (
        table.withColumn(
            position,
            F.struct(F.lit(index).alias("table"), column(position).alias("row")),
        )
        for index, table in enumerate(tables)
    )
    return deduplicate_rows(stack(*indexed_tables), position).withColumn(
        position, column(position)["row"]
    )


def unpivot_column_range(
    rows: DataFrame, first: str, last: str, *, name: str = "name", value: str = "value"
) -> DataFrame:
    """Unpivot the columns from ``first`` to ``last``, keeping null values and all other columns."""
    value_columns = columns.span(rows, first, last)
    return rows.unpivot(
        quote_identifiers(columns.columns_except(rows, value_columns)),
        quote_identifiers(value_columns),
        name,
        value,
    )


def pivot(
    rows: DataFrame,
    by: Sequence[str],
    label: str,
    names_by_value: Mapping[object, str],
    measures: Mapping[str, Column],
    *,
    other: str | None = None,
) -> DataFrame:
    """Pivot to one row per key, with a ``<name>_<measure>`` column for each declared name and aggregate.

    ``names_by_value`` maps values of ``label`` to names, and several values may share a name. The output
    schema does not depend on the data, so no scan is needed to infer it, and cells with no rows are null.
    Rows with an undeclared label, including null, go under the name ``other``. If ``other`` is not set, the
    query fails with an error naming the label, whereas Spark's own pivot would silently drop those rows.
    """
    names = list(dict.fromkeys([*names_by_value.values(), *filter(None, [other])]))
    output_columns = [f"{name}_{measure}" for name in names for measure in measures]
    columns.require_distinct_names([*by, *output_columns])
    undeclared_error = F.raise_error(
        F.printf(
            F.lit("undeclared %s '%s'"), F.lit(label), column(label).cast("string")
        )
    )
    cases = (
        F.when(column(label).eqNullSafe(value), name)
        for value, name in names_by_value.items()
    )
    with_pivot_key = rows.withColumn(
        "_cell", F.coalesce(*cases, F.lit(other) if other else undeclared_error)
    )
    return (
        with_pivot_key.groupBy(*quote_identifiers(by))
        .pivot("_cell", names)
        .agg(*measures.values())
        .toDF(*by, *output_columns)
    )


def collect_positive_tags(
    rows: DataFrame,
    by: Sequence[str],
    labels: Mapping[str, str],
    *,
    position: str,
    name: str,
) -> DataFrame:
    """For each key, list the labels of the columns that are positive in any of its rows.

    Labels are sorted by the ``position`` of the first such row, then by their order in ``labels``. A key with
    no positive values gets null. Aggregating one minimum per column avoids exploding the rows.
    """
    first_positions = {
        label: first_positive_position(amount_column, position)
        for amount_column, label in labels.items()
    }
    return rows.groupBy(*quote_identifiers(by)).agg(
        sort_tags_by_position(first_positions).alias(name)
    )


def first_positive_position(amount_column: str, position: str) -> Column:
    """Return an aggregate for the minimum ``position`` at which ``amount_column`` is positive."""
    return F.min(F.when(column(amount_column) > 0, column(position)))


def sort_tags_by_position(positions: Mapping[str, Column]) -> Column:
    """List the labels with a non-null position, sorted by position and then by input order."""
    candidates = [
        F.struct(
            position.alias("position"),
            F.lit(index).alias("index"),
            F.lit(label).alias("label"),
        )
        for index, (label, position) in enumerate(positions.items())
    ]
    present_tags = F.filter(
        F.array(*candidates), lambda tag: F.isnotnull(tag["position"])
    )
    return format_list(F.sort_array(present_tags)["label"])
