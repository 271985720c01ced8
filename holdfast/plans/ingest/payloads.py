"""Parse, validate and clean the JSON payloads of the landing feed.

The feed has at-least-once delivery. Records are deduplicated after parsing, so the shuffle moves
a few typed columns instead of the raw payloads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    lit,
    rint,
    struct,
    substring,
    try_variant_get,
    when,
    xxhash64,
)

from holdfast.functions.json_fields import (
    has_value,
    is_omitted,
    json_number,
    json_string,
    json_value,
    parse_json,
)
from holdfast.functions.numbers import clamp
from holdfast.operators.constraints import find_violations
from holdfast.schemas import (
    AGE_RANGE,
    DAILY_ACTIVITY,
    NOTIFICATIONS,
    SESSIONS,
    USERS,
    Field,
    TableSpec,
)
from holdfast.session import ALLOW_DUPLICATE_JSON_KEYS_CONF
from holdfast.sources import Sources

TARGET_TABLES = {
    spec.name: spec for spec in (USERS, DAILY_ACTIVITY, SESSIONS, NOTIFICATIONS)
}

# Limits enforced during cleaning, in addition to AGE_RANGE.
ACCURACY_RANGE = (50.0, 100.0)
MAX_COUNTRY_LENGTH = 49


def payload_fields(spec: TableSpec) -> list[Field]:
    """Return the fields read from the payload. Others come from the envelope or are generated."""
    return [
        field
        for field in spec.fields[1:]
        if field.name not in ("user_id", "arrived_at")
    ]


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session for `with_parsed_payloads`. Call this before reading payloads."""
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "true")


def with_parsed_payloads(df: DataFrame) -> DataFrame:
    """Add `document`: the parsed payload, or null if it is not exactly one JSON object.

    For duplicate keys, the last value is used. Spark needs a session setting to allow this.
    Raises ValueError if it is disabled, since valid records would be treated as malformed.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_JSON_KEYS_CONF).lower() != "true":
        raise ValueError(
            f"Reading payloads needs {ALLOW_DUPLICATE_JSON_KEYS_CONF}; call allow_repeated_keys"
        )
    # The parser stops after the first value. To detect trailing content, wrap the payload in an
    # array with a sentinel and check that the sentinel is parsed as the second element.
    sentinel = xxhash64("payload")
    wrapped = concat(lit("["), "payload", lit(","), sentinel.cast("string"), lit("]"))
    parsed = when(
        col("payload").rlike(r"\A[ \t\r\n]*\{"), parse_json(wrapped, levels=2)
    )
    is_single_object = try_variant_get("_parsed", "$[1]", "bigint") == sentinel
    document = when(is_single_object, try_variant_get("_parsed", "$[0]", "variant"))
    return df.withColumn("_parsed", parsed).select(
        *df.columns, _prevent_inlining(document).alias("document")
    )


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each filter that uses it."""
    return explode(array(expr))


def read_payloads(landing_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's landing records with their payload fields as typed columns.

    An omitted field takes its default and an explicit null stays null. `fault` is null if the
    payload conforms to the schema, otherwise `malformed` or `bad_type`.
    """
    fields = payload_fields(spec)
    parsed_df = with_parsed_payloads(
        landing_df.filter(col("target_table") == spec.name)
    )
    typed_values = struct(
        *[json_value("document", field).alias(field.name) for field in fields]
    )

    def get_value_or_default(field: Field) -> Column:
        value = col("_values")[field.name]
        if field.default is None:
            return value
        return coalesce(value, when(is_omitted("document", field.name), field.default))

    def has_type_error(field: Field) -> Column:
        return col("_values")[field.name].isNull() & has_value("document", field.name)

    any_type_error = array_contains(array(*map(has_type_error, fields)), True)
    parse_error = when(col("document").isNull(), "malformed").when(
        any_type_error, "bad_type"
    )
    return parsed_df.withColumn("_values", _prevent_inlining(typed_values)).select(
        *landing_df.columns,
        *[get_value_or_default(field).alias(field.name) for field in fields],
        parse_error.alias("fault"),
    )


def _parse_json_objects(landing_df: DataFrame, *specs: TableSpec) -> DataFrame:
    df = landing_df.filter(col("target_table").isin([spec.name for spec in specs]))
    return with_parsed_payloads(df).filter(col("document").isNotNull())


def conform_landed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw activity messages into rows, keeping those with a date and valid types."""
    allow_duplicate_json_keys(spark)
    activity_df = read_payloads(
        Sources(spark, data_dir)["landing_rows"], DAILY_ACTIVITY
    )
    payload_columns = [field.name for field in payload_fields(DAILY_ACTIVITY)]
    is_valid = col("fault").isNull() & col("activity_date").isNotNull()
    return (
        activity_df.filter(is_valid)
        .select("line_id", "user_id", *payload_columns)
        .distinct()
    )


def landed_user_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all required-value, length and age rule violations for each incoming signup.

    Types are not validated here: a value of the wrong type counts as present and passes the length
    and range rules.
    """

    def extract_raw_value(field: Field) -> Column:
        if field.bounds:
            integer_value = json_number("document", field.name, "bigint")
            return coalesce(integer_value, json_number("document", field.name))
        if field.max_length:
            return json_string("document", field.name)
        return when(has_value("document", field.name), True)

    allow_duplicate_json_keys(spark)
    signups_df = _parse_json_objects(Sources(spark, data_dir)["landing_rows"], USERS)
    raw_df = signups_df.withColumns(
        {field.name: extract_raw_value(field) for field in payload_fields(USERS)}
    )
    return find_violations(raw_df, USERS.fields, "line_id").distinct()


def clean_landed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round, clamp or truncate incoming age, country, minutes and accuracy to their limits."""

    def extract_number(spec: TableSpec, name: str) -> Column:
        return when(
            col("target_table") == spec.name, json_number("document", name)
        ).alias(name)

    allow_duplicate_json_keys(spark)
    parsed_df = _parse_json_objects(
        Sources(spark, data_dir)["landing_rows"], USERS, DAILY_ACTIVITY, SESSIONS
    )
    country = when(
        col("target_table") == USERS.name, json_string("document", "country")
    )
    raw_df = parsed_df.select(
        "line_id",
        "target_table",
        extract_number(USERS, "age"),
        country.alias("country"),
        extract_number(DAILY_ACTIVITY, "time_spent_minutes"),
        extract_number(SESSIONS, "accuracy_percentage"),
    )
    return clean_values(raw_df).distinct()


def clean_values(df: DataFrame) -> DataFrame:
    """Enforce limits on age, country, minutes and accuracy where present. Nulls are preserved."""
    cleaned_columns = {
        "age": clamp(rint("age"), *AGE_RANGE).cast("int"),
        "country": substring("country", 1, MAX_COUNTRY_LENGTH),
        "time_spent_minutes": clamp(col("time_spent_minutes"), low=0.0),
        "accuracy_percentage": clamp(col("accuracy_percentage"), *ACCURACY_RANGE),
    }
    return df.withColumns(
        {name: cleaned_columns[name] for name in df.columns if name in cleaned_columns}
    )
