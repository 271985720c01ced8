"""Text expressions for locale-independent upper-casing and change-detection row hashes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, concat_ws, lit, sha2

from holdfast.schemas import BOOLEAN, Field


def upper(text: str) -> Column:
    """Upper-case using the Unicode root locale. The built-in `upper` depends on the JVM locale."""
    return F.upper(collate(text, "UNICODE")).cast("string")


def row_hash(fields: Iterable[Field]) -> Column:
    """Return the hex SHA-256 of the `|`-joined fields (ISO dates, 1/0 booleans, null as empty)."""

    def format_field(field: Field) -> Column:
        value = (
            col(field.name).cast("int") if field.type == BOOLEAN else col(field.name)
        )
        return coalesce(value.cast("string"), lit(""))

    return sha2(concat_ws("|", *map(format_field, fields)), 256)
