"""URL filtering by lists that change over time: each capture is judged as of its fetch time.

The dated entries of a list become intervals of validity. Captures are expanded into the listed
rules that could apply to them, and an as-of join finds the interval in force. That join sorts
intervals and captures into one timeline per rule instead of pairing them, so its cost is their sum,
and a host with a third of the crawl is cut into slices of time. Everything is a built-in function.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    element_at,
    explode,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
)

from reachline.llm.documents import with_columns_evaluated_once
from reachline.operators.frames import aggregate, union_all
from reachline.operators.skew import (
    HotKeys,
    broadcast_or_salted_join,
    salted_join,
    get_shuffle_partitions,
)
from reachline.operators.timeline import Timeline, lead_value, forward_fill
from reachline.sources.scratch import materialize

# What an entry can say. Of entries that tie, the one whose action comes last here counts.
ACTIONS = ["remove", "allow", "block"]

_SCHEME_AND_USER = r"(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_HOST_AND_PORT = r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*"
# Group 1 is the host, and group 2 the path without query and fragment.
_URL_PATTERN = rf"^\s*{_SCHEME_AND_USER}{_HOST_AND_PORT}([^?#\s]*)"

_MIN_SLICE_ROWS = 100


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list_name, rule, action, valid_from, valid_to)``; an open end is null.

    An entry has a ``list_name``, a ``pattern``, an ``action``, and the times ``effective_at`` and
    ``expires_at``. A pattern is a domain, perhaps with a path. It holds until it expires or until
    the list's next entry for that pattern, which may just "remove" it. A null ``effective_at`` is
    the beginning of time. Entries with no host or an unknown action are ignored, and a null list
    name is a name like any other. Of entries at the same time the strictest counts, then the
    longest-lived.
    """
    entries = entries.select(
        "list_name", "pattern", "action", "effective_at", "expires_at"
    )
    parsed = _parse_url(entries, "pattern").where(size("labels") > 0)
    changes = parsed.select(
        struct(
            "list_name", _format_rule(col("labels"), col("segments")).alias("rule")
        ).alias("key"),
        col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        col("expires_at").cast("timestamp_ntz").alias("expires_at"),
        _action_priority(lower("action")).alias("strictness"),
    ).where("strictness > 0")
    winner = "max(struct(strictness, expires_at IS NULL, expires_at))"
    changes = materialize(aggregate(changes, ["key", "valid_from"], entry=winner))

    dated = (
        _build_timeline(changes, ["valid_from"])
        .scan(replaced=lead_value("struct(valid_from)"))
        .rows()
    )
    intervals = dated.select(
        "key.*",
        element_at(lit(ACTIONS), col("entry.strictness")).alias("action"),
        "valid_from",
        F.least("replaced.valid_from", "entry.expires_at").alias("valid_to"),
    )
    return intervals.where(
        "action != 'remove' AND coalesce(valid_from < valid_to, true)"
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``captures`` (``url``, ``fetched_at``) with the verdict at their fetch time.

    It adds ``blocked``, and the ``list_name``, ``rule`` and ``listed_since`` of the deciding entry,
    replacing columns of those names. A rule covers subdomains and whole path segments. The rule
    with the most labels and then the most segments decides, and between lists "block" beats
    "allow". Hosts compare in lower case and paths exactly. A capture without a host, a time or an
    entry in force is not blocked, and repeated rows get the same verdict. See
    ``validity_intervals`` for ``entries``.
    """
    row = col("row").withField("blocked", col("blocked"))
    for name in ("list_name", "rule", "listed_since"):
        row = row.withField(name, col("verdict")[name])
    return _apply_url_rules(captures, entries).select(row.alias("row")).select("row.*")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``captures`` that ``judge_captures`` does not block."""
    return _apply_url_rules(captures, entries).where("NOT blocked").select("row.*")


def _apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    fetched_at = col("fetched_at").cast("timestamp_ntz").alias("time")
    rows = captures.select(
        col("url").cast("string"), fetched_at, struct("*").alias("row")
    )
    intervals = materialize(build_validity_intervals(entries))
    lookups = _explode_lookup_keys(
        rows.select("url", "time").dropna().distinct(), intervals
    )

    in_force = _parse_url(_match_validity_intervals(lookups, intervals), "rule")
    verdict = struct(
        size("labels").alias("labels"),
        size("segments").alias("segments"),
        _action_priority(col("action")).alias("strictness"),
        *("action", "list_name", "rule", "listed_since"),
    )
    verdicts = materialize(
        in_force.groupBy("url", "time").agg(F.max(verdict).alias("verdict"))
    )
    judged = salted_join(rows, verdicts, ["url", "time"], "left")
    return judged.withColumn("blocked", col("verdict.action").eqNullSafe("block"))


def _explode_lookup_keys(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each fetch with the ``key`` of every rule that covers its URL and was ever listed."""
    listed = materialize(
        intervals.selectExpr("rule", "struct(list_name, rule) AS key").distinct()
    )
    deepest = _parse_url(listed, "rule").agg(
        F.max(size("labels")), F.max(size("segments"))
    )
    most_labels, most_segments = (lit(depth or 0) for depth in deepest.first())

    def depths(name: str, least: int, most: Column) -> Column:
        return explode(sequence(lit(least), F.least(size(name), most))).alias(
            f"n_{name}"
        )

    parsed = _parse_url(fetches, "url").where((size("labels") > 0) & (most_labels > 0))
    parsed = parsed.select("*", depths("labels", 1, most_labels))
    parsed = parsed.select("*", depths("segments", 0, most_segments))
    domain = F.slice("labels", -col("n_labels"), col("n_labels"))
    rule = _format_rule(domain, F.slice("segments", 1, col("n_segments"))).alias("rule")
    return broadcast_or_salted_join(
        parsed.select("url", "time", rule), listed, ["rule"]
    ).drop("rule")


def _match_validity_intervals(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """The lookups that fall into an interval of their key, with that interval's entry."""
    openings = intervals.selectExpr(
        "struct(list_name, rule) AS key",
        "valid_from AS time",
        "false AS is_lookup",
        "struct(action, valid_from AS listed_since, valid_to) AS opened",
    )
    events = materialize(
        union_all([openings, lookups.withColumn("is_lookup", lit(True))])
    )
    merged = (
        _build_timeline(events, ["time", "is_lookup"])
        .scan(latest=forward_fill("opened"))
        .rows()
    )
    inside = (
        "is_lookup AND latest IS NOT NULL AND coalesce(time < latest.valid_to, true)"
    )
    return merged.where(inside).select("url", "time", "key.*", "latest.*")


def _build_timeline(events: DataFrame, order: list[str]) -> Timeline:
    """Events by ``key``, slicing the keys that have more rows than an average partition."""
    share = max(
        events.count() // get_shuffle_partitions(events.sparkSession), _MIN_SLICE_ROWS
    )
    return Timeline.of(events, "key", order, HotKeys.of(events, ["key"], above=share))


def _parse_url(rows: DataFrame, column: str) -> DataFrame:
    """Add the ``labels`` of the host and the ``segments`` of the path of a URL or a pattern."""
    host, path = (regexp_extract(column, _URL_PATTERN, group) for group in (1, 2))
    labels = array_remove(split(lower(host), r"\."), "")
    return with_columns_evaluated_once(
        rows, labels=labels, segments=array_remove(split(path, "/"), "")
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _action_priority(action: Column) -> Column:
    return array_position(lit(ACTIONS), action).cast("int")
