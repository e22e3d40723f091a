"""Allow or block URLs by host and path rules, using a sort-merge range join.

A key is a host with its labels reversed, followed by a path. A rule matches the keys that have its
key as a prefix, which form an interval; any two such intervals are nested or disjoint. Interval
endpoints and URL keys are sorted together and matched in one sweep-line pass. Neither side is
broadcast, so the rules can be a blocklist of any size. Only built-in expressions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    last,
    least,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tillstream.llm.staging import stage
from tillstream.runtime import create_local_df, tasks_for

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SAMPLED_KEYS_PER_RANGE = 50

# Keys are hex-encoded, so these sentinels sort before and after any possible key suffix.
_BELOW_DIGITS, _ABOVE_DIGITS = ".", "G"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (``verdict``, ``host``, ``path``) tuples."""
    return create_local_df(
        spark, rules, StructType.fromDDL("verdict string, host string, path string")
    )


def apply_url_rules(
    pages_df: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence,
    then the longer host, then ``block``. If none matches, ``rule`` is null and the verdict is
    ``default``. A null rule path is treated as empty; rules without a host or verdict are ignored.

    All rows are preserved, including duplicates. Existing columns are kept unless they share a name
    with one of the four added columns. URLs can be any length, and either input may be empty.
    """
    url = coalesce(col("url"), lit(""))
    pages_df = pages_df.drop("rule", "verdict").withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    intervals_df = _build_rule_intervals(rules)
    probes_df = _build_probe_keys(
        pages_df.select("host", "path").distinct(), intervals_df
    )
    starts_df = intervals_df.select("key", lit(1).alias("step"), "rank")
    ends_df = intervals_df.select(
        concat("key", lit(_ABOVE_DIGITS)).alias("key"), lit(-1).alias("step")
    )
    events_df = probes_df.unionByName(starts_df, True).unionByName(ends_df, True)

    matches_df = _match_probes_to_intervals(stage(events_df, "url-events"))
    best_matches_df = matches_df.groupBy("host", "path").agg(F.max("top").alias("top"))
    verdicts_df = stage(
        best_matches_df.select("host", "path", "top.rule", "top.verdict"), "url-rules"
    )
    # Force a sort-merge join: verdicts grow with the pages but compress so well that Spark would broadcast them.
    joined_df = pages_df.join(verdicts_df.hint("merge"), ["host", "path"], "left")
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER, _UPPER.lower())


def _reversed_labels() -> Column:
    return reverse(split("host", r"\."))


def _key(labels: Column) -> Column:
    """Build the sort key. A slash terminates the host so that ``net`` doesn't match ``network``."""
    return F.hex(concat(array_join(labels, "."), lit("/"), "path"))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per rule ``key``, with its host ``depth`` and highest precedence ``rank``."""
    valid_rules_df = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(col("host").rlike(r"\A[^/]+\z") & col("verdict").isNotNull())
    rule = concat("host", "path")
    rank = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == "block").alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    labels = _reversed_labels()
    grouped_rules = valid_rules_df.groupBy(
        _key(labels).alias("key"), size(labels).alias("depth")
    )
    return grouped_rules.agg(F.max(rank).alias("rank"))


def _build_probe_keys(urls_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Build one probe key per URL and domain suffix, up to the maximum rule depth.

    Characters beyond the longest rule key can't affect a match, so they are replaced with a hash of
    the host and path. This salt spreads the URLs of a hot domain across many range partitions.
    """
    [[max_depth, max_key_length]] = intervals_df.agg(
        F.max("depth"), F.max(length("key"))
    ).collect()
    host_labels_df = urls_df.withColumn("labels", _reversed_labels())
    depths = sequence(lit(1), least(size("labels"), lit(max_depth or 1)))
    key = substring(_key(F.slice("labels", 1, col("depth"))), 1, max_key_length or 0)
    salted_key = concat(key, lit(_BELOW_DIGITS), F.hex(F.hash("host", "path")))
    return host_labels_df.withColumn("depth", explode(depths)).select(
        salted_key.alias("key"), lit(0).alias("step"), "host", "path"
    )


def _match_probes_to_intervals(events_df: DataFrame) -> DataFrame:
    """Return the probes that fall in an interval, with the innermost interval's rank as ``top``.

    The key space is split into balanced ranges, one per task, and an interval's start is replicated
    to every range it overlaps. The running sum of start and end events is the height of the stack
    of active rules, and the top rule is the one that most recently started at that height.
    """
    bounds = _range_bounds(events_df)
    end_key = concat("key", when(col("step") == 1, _ABOVE_DIGITS).otherwise(""))
    events_df = _with_range_id(
        events_df.withColumn("reach", end_key), "reach", bounds, "last_range"
    )
    events_df = _with_range_id(events_df, "key", bounds, "first_range")
    running_frame = Window.unboundedPreceding, Window.currentRow
    range_window = (
        Window.partitionBy("range").orderBy("key").rowsBetween(*running_frame)
    )
    height_window = (
        Window.partitionBy("range", "height").orderBy("key").rowsBetween(*running_frame)
    )
    return (
        events_df.withColumn("range", explode(sequence("first_range", "last_range")))
        .repartitionById(len(bounds) + 1, "range")
        .withColumn("height", F.sum("step").over(range_window))
        .filter("height > 0")
        .withColumn("top", last("rank", ignorenulls=True).over(height_window))
        .filter("step = 0")
    )


def _range_bounds(events_df: DataFrame) -> list[str]:
    """Sample range partition boundaries. They balance the load and don't affect the result."""
    event_count = events_df.count()
    sample_size = (
        tasks_for(events_df.sparkSession, event_count) * _SAMPLED_KEYS_PER_RANGE
    )
    sample_df = events_df.select("key").sample(
        min(1.0, sample_size / max(event_count, 1)), seed=0
    )
    keys = sorted({key for [key] in sample_df.collect()})
    return keys[_SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE]


def _with_range_id(
    events_df: DataFrame, key: str, bounds: list[str], name: str
) -> DataFrame:
    """Add column ``name`` with the number of bounds below ``key``, using an unrolled binary search."""
    bounds_array = split(lit(" ".join(bounds)), " ")
    range_id = col(name)
    events_df = events_df.withColumn(name, lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        candidate_id = range_id + (1 << bit)
        is_above = col(key) > try_element_at(bounds_array, candidate_id)
        events_df = events_df.withColumn(
            name, when(is_above, candidate_id).otherwise(range_id)
        )
    return events_df
