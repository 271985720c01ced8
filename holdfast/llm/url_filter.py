"""URL allow/block filtering using sort-merge range joins.

Reversing the labels of `www.example.org` gives the key `org.example.www.`, so a host and all its
subdomains form one key interval. URLs and intervals are sorted together, and a sweep-line scan
maintains a stack of the open nested intervals. The first sweep matches each URL to the hosts that
have rules; the second, keyed on host and path, finds the longest matching path for each such host.

Rules are an ordinary DataFrame. Nothing is broadcast, each task holds only its stack, and the sort
is split into balanced partitions even when URLs or rules are skewed towards one host.
"""

import string
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    sequence,
    split,
    struct,
    substring_index,
    translate,
    url_decode,
    when,
    xxhash64,
)

from holdfast.llm.corpus import read_table, sanitize_text
from holdfast.operators.frames import literal_frame, make_struct
from holdfast.operators.ordered import SLICE_COL, with_slices
from holdfast.runtime import materialize

VERDICTS = ("allow", "block")
PAGE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UNRESERVED_HEX_PATTERN = r"(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_OPENS, _POINT, _CLOSES = range(3)

# Neither byte occurs in UTF-8, so one can terminate a host and the other sorts after every key.
_HOST_TERMINATOR = b"\xfe"
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    keep_cols: Sequence[str] = ("page_id",),
    url: Column | str = "url",
) -> DataFrame:
    """Return `keep_cols` and the URL's host, path, rule and verdict for each row of `pages`.

    The host follows the first `://` and is ASCII-lowercased; the path ends at `?` or `#`. Both are
    empty if the URL is null or has no `://`. Rows with null or duplicate ids are preserved. URLs
    are matched as is; pass `url=canonicalise_url("url")` if they may be obfuscated to evade rules.

    A row of `rules` (host, path, verdict) matches URLs on its host or any subdomain by path
    prefix. Precedence goes to the longest combined host and path, then the longer host, then
    `block`. An empty host matches every URL and a null path is treated as empty. Rules with a null
    host or an unknown verdict are ignored. If no rule matches, `rule` is null and the verdict is
    `default`.
    """
    url = sanitize_text(url)
    parsed_url = struct(
        monotonically_increasing_id().alias("number"),
        struct(*keep_cols).alias("kept"),
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    urls = materialize(pages.select(parsed_url.alias("item")))
    rules = materialize(
        rules.filter(col("host").isNotNull() & col("verdict").isin(*VERDICTS))
        .groupBy(
            _ascii_lower(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )

    domain_prefix = when(col("host") == "", b"").otherwise(_host_key(col("host")))
    host_matches = find_matching_prefixes(
        urls.withColumn("key", _host_key(col("item.host"))),
        rules.select(domain_prefix.alias("key"), col("host").alias("label")).distinct(),
    )
    by_domain = materialize(
        host_matches.select("item", explode_outer("labels").alias("domain"))
    )
    rule_priority = struct(
        length(concat("host", "path")).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        concat("host", "path").alias("rule"),
    )
    join_key = coalesce(_path_key("domain", "item.path"), lit(b""))
    path_matches = find_matching_prefixes(
        by_domain.select("item", join_key.alias("key")),
        rules.select(
            _path_key("host", "path").alias("key"), rule_priority.alias("label")
        ),
    )
    best_matches = path_matches.groupBy("item").agg(
        F.max(array_max("labels")).alias("winner")
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return best_matches.select(
        "item.kept.*", "item.host", "item.path", "winner.rule", verdict
    )


def canonicalise_url(url: Column | str) -> Column:
    """Normalise a URL to its canonical scheme, host and path, or null if it has no `://`.

    Strips user info, port, trailing dots in the host, query and fragment. Decodes percent-encoded
    letters, digits and `-._~`, collapses repeated slashes, resolves `.` and `..`, and replaces an
    empty path with `/`.
    """
    url = sanitize_text(url)
    scheme = _ascii_lower(substring_index(url, "://", 1))
    authority, path = (
        _percent_decode(regexp_extract(url, _URL_PATTERN, group)) for group in (1, 2)
    )
    host = regexp_replace(substring_index(authority, "@", -1), r":[0-9]*+\z", "")
    host = _ascii_lower(rtrim(host, lit(".")))

    # Scan right to left, keeping a segment unless a pending `..` cancels it.
    def resolve_segment(acc: Column, segment: Column) -> Column:
        is_name = ~segment.isin("", ".", "..")
        pending = acc["waiting"]
        prefix = when(is_name & (pending == 0), concat(lit("/"), segment)).otherwise("")
        delta = (segment == "..").cast("int") - (is_name & (pending > 0)).cast("int")
        return make_struct(path=concat(prefix, acc["path"]), waiting=pending + delta)

    trailing_slash = when(
        substring_index(path, "/", -1).isin("", ".", ".."), "/"
    ).otherwise("")
    initial = make_struct(path=trailing_slash, waiting=lit(0))
    resolved_path = aggregate(reverse(split(path, "/")), initial, resolve_segment)[
        "path"
    ]
    return when(url.contains("://"), concat(scheme, lit("://"), host, resolved_path))


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each `item` in `points` with the `labels` of its key's `prefixes`, shortest first.

    Keys must be binary and non-null, and unique within `prefixes` (key, label). Both inputs are
    scanned several times. Each prefix is replicated to every slice that its interval overlaps.
    """
    starts = prefixes.select(
        "key", "label", col("key").alias("at"), lit(_OPENS).alias("event")
    )
    ends = starts.withColumns(
        {"at": concat("key", lit(_UPPER_BOUND_SENTINEL)), "event": lit(_CLOSES)}
    )
    probes = points.select(
        "key", "item", col("key").alias("at"), lit(_POINT).alias("event")
    )
    events = starts.union(ends).unionByName(probes, allowMissingColumns=True)
    sliced_df, num_slices = with_slices(events, ["at", "event", xxhash64("item")])

    is_point = col("event") == _POINT
    intervals = (
        sliced_df.filter(~is_point)
        .groupBy("key", "label")
        .agg(sequence(F.min(SLICE_COL), F.max(SLICE_COL)).alias("slices"))
        .select(
            "key",
            "label",
            explode("slices").alias(SLICE_COL),
            lit(_OPENS).alias("event"),
        )
    )
    merged_df = (
        sliced_df.filter(is_point)
        .unionByName(intervals, allowMissingColumns=True)
        .select("key", is_point.alias("is_point"), "item", "label", SLICE_COL)
        .repartitionById(num_slices, SLICE_COL)
        .sortWithinPartitions("key", "is_point")
    )
    output_schema = merged_df.select("item", array("label").alias("labels")).schema
    return merged_df.mapInArrow(_sweep_prefixes, output_schema)


def _sweep_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prefix_stack, label_stack = [], []
    for batch in batches:
        matched_labels = []
        keys = batch["key"].to_pylist()
        point_flags = batch["is_point"].to_pylist()
        for row_index, (key, is_point) in enumerate(zip(keys, point_flags)):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                prefix_stack.pop()
                label_stack = label_stack[:-1]
            if is_point:
                matched_labels.append(label_stack)
            else:
                prefix_stack.append(key)
                label_stack = [*label_stack, batch["label"][row_index].as_py()]
        items = batch["item"].filter(batch["is_point"])
        labels = pa.array(matched_labels, pa.list_(batch["label"].type))
        yield pa.record_batch([items, labels], ["item", "labels"])


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _percent_decode(text: Column) -> Column:
    escaped = regexp_replace(text, f"%(?!{_UNRESERVED_HEX_PATTERN})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _path_key(host_col: str, path_col: str) -> Column:
    return concat(
        _host_key(col(host_col)), lit(_HOST_TERMINATOR), col(path_col).cast("binary")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict under the crawl rules. Unmatched pages are allowed."""
    rules = [
        make_struct(host=host, path=path, verdict=verdict)
        for host, path, verdict in PAGE_RULES
    ]
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), literal_frame(spark, rules)
    )
