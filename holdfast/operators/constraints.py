"""Defaults, row-level rules and key constraints as queries, since Parquet enforces none of them."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    when,
)

from holdfast.operators.frames import make_struct
from holdfast.runtime import coalesce_if_small
from holdfast.schemas import Field, ForeignKey, TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that must hold before they are published."""


class Rule(NamedTuple):
    """A validation rule for one column. `broken` is true for the rows that violate it."""

    column: str
    name: str
    broken: Column


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project and cast to the table schema. Missing columns get defaults; nulls are preserved."""
    existing_cols = set(df.columns)

    def conform_column(field: Field) -> Column:
        value = col(field.name) if field.name in existing_cols else lit(field.default)
        return value.cast(field.type).alias(field.name)

    return df.select([conform_column(field) for field in spec.fields])


def build_row_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build the fields' `required`, `length` and `range` rules. Nulls violate only `required`."""
    rules = []
    for field in fields:
        value = col(field.name)
        if field.required:
            rules.append(Rule(field.name, "required", value.isNull()))
        if field.max_length:
            rules.append(Rule(field.name, "length", length(value) > field.max_length))
        if field.bounds:
            rules.append(Rule(field.name, "range", ~value.between(*field.bounds)))
    return rules


def find_violations(df: DataFrame, fields: Iterable[Field], id_col: str) -> DataFrame:
    """Return one row per rule violation, with `id_col`, `column_name` and `rule_name`."""
    violations = [
        when(rule.broken, make_struct(column_name=rule.column, rule_name=rule.name))
        for rule in build_row_rules(fields)
    ]
    return df.select(id_col, inline(array_compact(array(*violations))))


def count_violations(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Return one row per rule with its checked and violating row counts, in a single scan."""
    counts = [
        make_struct(
            column_name=rule.column,
            rule_name=rule.name,
            checked_rows=count("*"),
            violating_rows=count_if(rule.broken),
        )
        for rule in build_row_rules(fields)
    ]
    return df.agg(array(*counts).alias("rules")).select(inline("rules"))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their `row_count`, excluding null keys."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return counts.filter(col("row_count") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `ConstraintError` if any key value is duplicated."""
    duplicate = repeated_keys(coalesce_if_small(df), keys).first()
    if duplicate:
        raise ConstraintError(f"Key is not unique: {duplicate.asDict()}")


def count_foreign_key_usage(
    child: DataFrame, parent: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Return each foreign `key` in `child`, including null, with its `row_count` and `is_orphan`.

    Rows are aggregated before the join to avoid skew from hot keys.
    """
    key_counts = child.groupBy(col(fk.column).alias("key")).agg(
        count("*").alias("row_count")
    )
    parent_keys = parent.select(
        col(fk.parent.key).alias("key"), lit(True).alias("is_known")
    )
    is_orphan = col("key").isNotNull() & col("is_known").isNull()
    return key_counts.join(parent_keys, "key", "left").select(
        "key", "row_count", is_orphan.alias("is_orphan")
    )
