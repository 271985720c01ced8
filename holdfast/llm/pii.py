"""Pseudonymise PII with realistic surrogates while preserving referential integrity.

Each surrogate is derived from a keyed digest of its entity, so an entity maps to the same surrogate
in every document without a lookup. Collisions are then resolved across the corpus: no two entities
may share a surrogate, and no surrogate may equal a real value. Only the few entities that needed a
retry are joined back to the texts. No intermediate table stores raw PII.
"""

import warnings
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    size,
    struct,
    xxhash64,
)

from holdfast.llm.corpus import read_table, sanitize_text
from holdfast.llm.entities import find_mentions
from holdfast.llm.surrogates import (
    digest,
    is_widened,
    generate_surrogate,
    match_original_format,
)
from holdfast.llm.tasks import make_row_udf, repartition_small_input
from holdfast.operators.frames import union_all
from holdfast.operators.joins import lookup
from holdfast.runtime import materialize

SECRET_CONFIG_KEY = "spark.holdfast.pii.secret"
INSECURE_DEFAULT_KEY = "for trials only"
MAX_ATTEMPTS_PER_PASS = 32
MAX_ATTEMPTS = 1024

_ENTITY_SCHEMA = "struct<digest: binary, kind: string, shape: string>"
_SPAN_SCHEMA = "struct<kind: string, start: int, end: int, widened: boolean>"
_REWRITTEN_TEXT_SCHEMA = f"struct<text: string, spans: array<{_SPAN_SCHEMA}>>"


def pseudonymise(docs: DataFrame, key: str, spans: str | None = None) -> DataFrame:
    """Replace every PII entity in the `text` of `docs` (doc_id, text, ...) with a surrogate.

    Detects email and IP addresses; phone, card, bank account and social security numbers; passwords
    and keys; streets with a house number; numeric dates of birth; and names that have a title, a
    cue such as "my name is", or a common given name. Surrogates preserve the kind, script, case,
    punctuation, length and checksum validity of formatted values, the layout of dates, and the
    script and gender of names. They are `widened` (longer values or earlier dates) only when the
    corpus exhausts a format's value space. Initials have too few possible values to stay unique.

    `spans` names a column to add or replace, listing each surrogate's kind, start and end offsets
    in code points, and `widened` flag. Null text stays null and has no spans. All rows and other
    columns are preserved regardless of ID. The mapping depends only on `key` and the entity set.
    """
    if not key:
        raise ValueError("The key must not be empty")
    secret = key.encode()
    text_hash = xxhash64("text").alias("text_hash")
    extract_udf = make_row_udf(
        partial(_extract_entities, secret), f"array<{_ENTITY_SCHEMA}>"
    )
    mentions = materialize(
        repartition_small_input(docs).select(
            text_hash, explode(extract_udf(sanitize_text("text"))).alias("entity")
        )
    ).distinct()

    retried_entities = resolve_collisions(
        mentions.select("entity").distinct(), secret
    ).filter("attempt > 0")
    retries_by_text = (
        lookup(
            mentions, retried_entities, on="entity", spread_by="text_hash", how="inner"
        )
        .groupBy("text_hash")
        .agg(
            collect_list(struct("entity.digest", "entity.shape", "attempt")).alias(
                "redrawn"
            )
        )
    )
    rows = repartition_small_input(docs).select(
        text_hash, "doc_id", struct("*").alias("row")
    )
    rows = lookup(
        rows, materialize(retries_by_text), on="text_hash", spread_by="doc_id"
    )
    rewrite_udf = make_row_udf(partial(_rewrite_text, secret), _REWRITTEN_TEXT_SCHEMA)
    rows = rows.withColumn("new", rewrite_udf(make_valid_utf8("row.text"), "redrawn"))
    row = col("row").withField("text", col("new.text"))
    if spans:
        row = row.withField(spans, col("new.spans"))
    return rows.select(row.alias("row")).select("row.*")


def resolve_collisions(entities: DataFrame, secret: bytes) -> DataFrame:
    """Find an `attempt` for each distinct `entity` whose surrogate is unique and not a real value.

    Each pass generates candidates for the next attempts of the unresolved entities. When candidates
    collide, the lowest attempt takes precedence, with ties broken by the lowest digest.
    """
    pending = materialize(entities)
    reserved = [pending.select(col("entity.digest").alias("claim"))]
    resolved = []
    surrogate_digest_udf = make_row_udf(partial(_surrogate_digest, secret), "binary")
    attempts = range(1)
    while attempts.start < MAX_ATTEMPTS:
        entity_attempts = pending.withColumn("attempt", explode(lit(list(attempts))))
        candidates = entity_attempts.withColumn(
            "claim", surrogate_digest_udf("entity", "attempt")
        )
        available = candidates.join(union_all(reserved), "claim", "left_anti")
        assigned = materialize(
            _first_row_per_key("entity", _first_row_per_key("claim", available))
        )
        resolved.append(assigned.select("entity", "attempt"))
        reserved.append(assigned.select("claim"))
        if assigned.count() == pending.count():
            return union_all(resolved)
        pending = materialize(pending.join(assigned, "entity", "left_anti"))
        batch_size = min(4 * len(attempts), MAX_ATTEMPTS_PER_PASS)
        attempts = range(attempts.stop, attempts.stop + batch_size)
    raise RuntimeError(f"No free surrogate is left for a {pending.first().entity.kind}")


def get_secret_key(spark: SparkSession) -> str:
    """Return the key in `spark.holdfast.pii.secret`, or warn and return an insecure default."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        warnings.warn(
            f"Set {SECRET_CONFIG_KEY}: surrogates of the trial key can be traced",
            stacklevel=2,
        )
    return key or INSECURE_DEFAULT_KEY


def _first_row_per_key(key: Column | str, candidates: DataFrame) -> DataFrame:
    first_row = F.min(struct("attempt", "entity", "claim"))
    return candidates.groupBy(key).agg(first_row.alias("first")).select("first.*")


def _extract_entities(secret: bytes, text: str) -> list[tuple]:
    entities = {
        mention[2:] for mention in find_mentions(text) if mention.kind != "initial"
    }
    return [
        (digest(secret, kind, value), kind, shape)
        for kind, value, shape in sorted(entities)
    ]


def _surrogate_digest(secret: bytes, entity: dict, attempt: int) -> bytes:
    surrogate = generate_surrogate(
        entity["digest"], entity["kind"], entity["shape"], attempt
    )
    return digest(secret, entity["kind"], surrogate)


def _rewrite_text(secret: bytes, text: str | None, redrawn: list[dict] | None) -> tuple:
    if text is None:
        return None, []
    attempts = {
        (entry["digest"], entry["shape"]): entry["attempt"] for entry in redrawn or ()
    }
    parts, spans, position, offset = [], [], 0, 0
    for start, end, kind, value, shape in find_mentions(text):
        entity_digest = digest(secret, kind, value)
        attempt = attempts.get((entity_digest, shape), 0)
        while (
            surrogate := generate_surrogate(entity_digest, kind, shape, attempt)
        ) == value:
            attempt += 1
        replacement = match_original_format(text[start:end], kind, surrogate)
        parts += [text[position:start], replacement]
        spans.append(
            (
                kind,
                start + offset,
                start + offset + len(replacement),
                is_widened(shape, attempt),
            )
        )
        position = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*parts, text[position:]]), spans


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with its replacement counts and spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rewritten = pseudonymise(docs, get_secret_key(spark), spans="spans")
    widened_count = size(F.filter("spans", lambda span: span["widened"])).alias(
        "widened"
    )
    return rewritten.select(
        "doc_id", "text", size("spans").alias("replaced"), "spans", widened_count
    )
