"""Data quality checks: grain, orphan keys, late-arriving rows and source count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reachline.functions.statuses import IS_EXCLUDED
from reachline.model import feeds, tables
from reachline.model.checkpoints import FILTER_CHECKPOINTS, UNKNOWN, Checkpoint
from reachline.model.feeds import KEY
from reachline.operators.frames import (
    aggregate,
    max_row_per_group,
    literal_table,
    union_all,
)
from reachline.operators.skew import HotKeys, with_unit_row_count
from reachline.operators.timeline import Timeline, running_total
from reachline.sources.raw import RawTables
from reachline.sources.scratch import materialize
from reachline.sources.warehouse import Snapshot
from reachline.transforms.history import compute_funnel_changes
from reachline.transforms.silver import HAS_KEY
from reachline.transforms.star import IS_KNOWN, Labels, Star

# Display name of each filter in the cross-check. The source activity log uses the checkpoint name.
_CHECK_NAMES = (
    (Checkpoint.CONSENT, "Consent & DNC filter"),
    (Checkpoint.SPECIALTY, "Specialty eligibility filter"),
    (Checkpoint.TIER, "Tier / engagement filter"),
    (Checkpoint.SUPPRESSION, "Final send-ready filter"),
)

MULTI_ROW_CHECKPOINTS = (
    Checkpoint.SUPPRESSION,
    Checkpoint.JOURNEY,
    Checkpoint.CONTACT,
    Checkpoint.ENGAGEMENT,
)
_KEYED_FEEDS = tuple(f for f in feeds.FEEDS if KEY in f.columns and f != feeds.PROFILES)
_EVENT_FEEDS = tuple(f for f in _KEYED_FEEDS if f.time_column)


def layer_row_counts(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute each layer's expected subscriber row count without building the layers."""
    return aggregate(
        _count_rows_per_key(profiles, contacts),
        [],
        bronze_row_count="coalesce(sum(hcp_rows), 0)",
        silver_row_count="coalesce(sum(silver_rows), 0)",
        gold_row_count=f"coalesce(sum(if({HAS_KEY}, 1, hcp_rows)), 0)",
    )


def count_stored_layer_rows(snapshot: Snapshot) -> DataFrame:
    """Count the subscriber rows stored in Bronze, Silver and Gold, to detect a stale layer."""
    layers = {
        "bronze_row_count": RawTables.stored(snapshot).profiles,
        "silver_row_count": snapshot.read(tables.SUBSCRIBER),
        "gold_row_count": snapshot.read(tables.DIM_SUBSCRIBER).where(IS_KNOWN),
    }
    layer_rows = union_all(
        df.selectExpr(f"'{name}' AS layer") for name, df in layers.items()
    )
    return aggregate(
        layer_rows, [], **{name: f"count_if(layer = '{name}')" for name in layers}
    )


def subscriber_key_problems(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return keys that are duplicated in Silver or collide with the reserved unknown member key."""
    is_reserved = f"{KEY} = '{UNKNOWN}'"
    return (
        _count_rows_per_key(profiles, contacts)
        .where(f"{HAS_KEY} AND (silver_rows > 1 OR {is_reserved})")
        .selectExpr("*", f"if({is_reserved}, 'RESERVED', 'REPEATED') AS problem")
    )


def find_fact_grain_violations(counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return known HCPs with multiple rows at a checkpoint; multiple statuses mean a conflict."""
    # Each status has one reason per checkpoint, so statuses are already distinct within a group.
    checkpoint_counts = aggregate(
        counts.join(profiles.select(KEY).distinct(), KEY, "left_semi"),
        [KEY, "checkpoint_key"],
        row_count="sum(row_count)",
        distinct_statuses="count(event_status)",
    )
    return checkpoint_counts.where("row_count > 1")


def count_orphan_keys_by_feed(raw: RawTables) -> DataFrame:
    """Count each feed's orphan rows, and how many would match an HCP ignoring case and padding.

    Profiles are unioned and aggregated with the feeds instead of joined. Spark underestimates the
    size of the key column in such a wide table and would broadcast millions of keys to every task.
    """
    feed_keys = [
        raw[f].selectExpr(KEY, f"{i} AS feed") for i, f in enumerate(_KEYED_FEEDS)
    ]
    count_exprs = ", ".join(f"count_if(feed = {i})" for i in range(len(feed_keys)))
    key_counts = aggregate(
        union_all([*feed_keys, raw.profiles.selectExpr(KEY, "true AS is_profile")]),
        [KEY],
        is_known="count(is_profile) > 0",
        row_counts=f"array({count_exprs})",
    )
    # Each window partition has one row per case or padding variant, however frequent the key is.
    key_usage = key_counts.selectExpr(
        "*",
        f"{HAS_KEY} AND NOT is_known AS is_orphan",
        f"bool_or(is_known) OVER (PARTITION BY upper(trim({KEY}))) AS is_alike",
    ).selectExpr("*", "posexplode(row_counts) AS (feed, row_count)")
    totals = aggregate(
        key_usage.where("row_count > 0"),
        ["feed"],
        total_rows="sum(row_count)",
        null_key_rows=f"sum(row_count) FILTER (WHERE {KEY} IS NULL)",
        orphan_rows="sum(row_count) FILTER (WHERE is_orphan)",
        orphan_keys="count_if(is_orphan)",
        recoverable_rows="sum(row_count) FILTER (WHERE is_orphan AND is_alike)",
    )
    feed_labels = enumerate(feed.label for feed in _KEYED_FEEDS)
    all_feeds = literal_table(
        key_usage.sparkSession, feed_labels, "feed int, target_table string"
    )
    return all_feeds.join(totals, "feed", "left").drop("feed").fillna(0)


def profile_late_arrivals(raw: RawTables) -> DataFrame:
    """Count rows by event-to-load delay in calendar days, with the cumulative share loaded."""
    delays = union_all(
        raw[feed].selectExpr(
            f"'{feed.label}' AS target_table",
            f"bigint(datediff(date(load_timestamp), date({feed.time_column}))) AS delay_days",
        )
        for feed in _EVENT_FEEDS
    )
    # Window partitions stay small: one row per distinct delay.
    window = "PARTITION BY target_table, delay_days IS NULL"
    share = f"sum(row_count) OVER ({window} ORDER BY delay_days) / sum(row_count) OVER ({window})"
    return aggregate(
        delays, ["target_table", "delay_days"], row_count="count(*)"
    ).selectExpr("*", f"if(delay_days IS NULL, NULL, {share}) AS cumulative_share")


def source_cross_check(
    counts: DataFrame, activity_log: DataFrame, labels: Labels
) -> DataFrame:
    """Compare each filter's recomputed exclusion count with the source's latest logged run."""
    recomputed = aggregate(
        counts.where(IS_EXCLUDED), ["checkpoint_key"], excluded="sum(row_count)"
    )
    reported = max_row_per_group(
        _get_filter_runs(activity_log, labels),
        ["checkpoint_key"],
        ["run_timestamp", "run_id", "excluded_count"],
    )
    schema = "checkpoint_key bigint, check_name string"
    return (
        literal_table(counts.sparkSession, _CHECK_NAMES, schema)
        .join(recomputed, "checkpoint_key", "left")
        .join(reported, "checkpoint_key", "left")
        .selectExpr(
            "check_name",
            "coalesce(excluded, 0) AS recomputed_count",
            "excluded_count AS automation_studio_reported_count",
        )
    )


def cross_check_source_by_run(raw: RawTables, labels: Labels) -> DataFrame:
    """Compare each logged filter run with exclusions recomputed from data loaded as of that run."""
    hot_keys = HotKeys.of(
        raw.profiles.select(KEY).union(raw.memberships.select(KEY)), [KEY]
    )
    changes = compute_funnel_changes(raw, only=FILTER_CHECKPOINTS, hot=hot_keys).where(
        "excluded != 0"
    )
    runs = aggregate(
        _get_filter_runs(raw.activity_log, labels).where("run_timestamp IS NOT NULL"),
        [
            "checkpoint_key",
            "activity_name",
            "run_id",
            "run_timestamp AS period",
            "true AS is_run",
        ],
        reported_count="max(excluded_count)",
    )
    deltas = changes.selectExpr(
        "checkpoint_key", "period", "false AS is_run", "excluded"
    )
    return (
        Timeline.of(
            materialize(union_all([runs, deltas])),
            "checkpoint_key",
            ["period", "is_run"],
        )
        .scan(recomputed_count=running_total("excluded"))
        .rows()
        .where("is_run")
        .selectExpr(
            "activity_name",
            "run_id",
            "period AS run_timestamp",
            "reported_count",
            "recomputed_count",
            "recomputed_count - reported_count AS difference",
        )
    )


def find_activity_log_inconsistencies(
    activity_log: DataFrame, labels: Labels
) -> DataFrame:
    """Find inconsistencies in the source activity log, which limit what a cross-check can prove.

    Returns one row per run, filter and problem. CONFLICT: the filter was logged with different
    counts. INCOMPLETE: a count is null. ARITHMETIC: input minus output differs from the excluded
    count. HANDOVER: the input count differs from the previous filter's output count.
    """
    count_columns = ("input_count", "output_count", "excluded_count")
    counts_struct = f"struct({', '.join(count_columns)})"
    filter_runs = aggregate(
        _get_filter_runs(activity_log, labels).where("run_id IS NOT NULL"),
        ["run_id", "checkpoint_key", "activity_name"],
        logged=f"max({counts_struct})",
        is_conflict=f"min({counts_struct}) != max({counts_struct})",
    ).selectExpr("*", "logged.*")
    # Each window partition holds only the four filters of one run.
    previous_output_expr = (
        "max(output_count) OVER (PARTITION BY run_id ORDER BY checkpoint_key"
        " RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    checks = {
        "CONFLICT": "is_conflict",
        "INCOMPLETE": " OR ".join(f"{column} IS NULL" for column in count_columns),
        "ARITHMETIC": "try_subtract(input_count, output_count) != excluded_count",
        "HANDOVER": "input_count != previous_output",
    }
    stack_args = ", ".join(
        f"'{problem}', {condition}" for problem, condition in checks.items()
    )
    return (
        filter_runs.selectExpr("*", f"{previous_output_expr} AS previous_output")
        .selectExpr("*", f"stack({len(checks)}, {stack_args}) AS (problem, applies)")
        .where("applies")
        .selectExpr(
            "run_id", "activity_name", "problem", *count_columns, "previous_output"
        )
    )


def describe_tables(named_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each Silver table's rows, keys and time range. The activity log's key is run_id."""

    def select_key_and_time(name: str, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        key = KEY if KEY in dtypes else "run_id"
        time_columns = [
            column for column, dtype in dtypes.items() if dtype == "timestamp_ntz"
        ]
        time_expr = time_columns[0] if time_columns else "CAST(NULL AS timestamp_ntz)"
        return df.selectExpr(
            f"'{name}' AS table_name", f"{key} AS key", f"{time_expr} AS time"
        )

    totals = aggregate(
        union_all(select_key_and_time(name, df) for name, df in named_tables.items()),
        ["table_name"],
        row_count="count(*)",
        distinct_keys="count(DISTINCT key)",
        null_keys="count_if(key IS NULL)",
        first_timestamp="min(time)",
        last_timestamp="max(time)",
    )
    table_names = literal_table(
        totals.sparkSession, zip(named_tables), "table_name string"
    )
    return table_names.join(totals, "table_name", "left").fillna(0)


def describe_star(star: Star) -> DataFrame:
    """Count fact rows and subscribers by brand, checkpoint, reason and status."""
    totals = aggregate(
        with_unit_row_count(star.fact),
        ["bu_brand_key", "checkpoint_key", "reason_key", "event_status"],
        fact_rows="sum(row_count)",
        subscribers=f"count(DISTINCT if({IS_KNOWN}, subscriber_sk, NULL))",
        unresolved_rows=f"sum(if({IS_KNOWN}, 0, row_count))",
    )
    labelled = (
        totals.join(star.bu_brands, "bu_brand_key")
        .join(star.labels.checkpoints, "checkpoint_key")
        .join(star.labels.reasons, "reason_key")
    )
    return labelled.selectExpr(
        "brand_name", "checkpoint_id", "reason_code", *totals.columns[3:]
    )


def compare_brand_counts(before: Star, after: Star) -> DataFrame:
    """Count each brand's fact rows in both versions, and its HCPs and lost rows in ``after``."""
    combined_facts = union_all(
        [
            before.fact.selectExpr("bu_brand_key", "true AS is_old"),
            after.fact.selectExpr("*", "false AS is_old"),
        ]
    )
    totals = aggregate(
        combined_facts,
        ["bu_brand_key"],
        rows_before="count_if(is_old)",
        rows_after="count_if(NOT is_old)",
        hcps=f"count(DISTINCT if({IS_KNOWN}, subscriber_sk, NULL))",
        lost_rows="count_if(excluded_flag OR failed_flag)",
    )
    brands = after.bu_brands.select("bu_brand_key", "business_unit_id", "brand_id")
    return brands.join(totals, "bu_brand_key", "left").fillna(0)


def count_member_usage(dimension: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Add the number of referencing fact rows to each member of a small dimension."""
    usage = aggregate(counts, [key], fact_rows="sum(row_count)")
    return dimension.join(usage, key, "left").fillna({"fact_rows": 0})


def _count_rows_per_key(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Count each profile key's rows in both raw tables and derive its expected Silver row count."""
    tagged_keys = profiles.selectExpr(KEY, "true AS is_profile").union(
        contacts.where(HAS_KEY).selectExpr(KEY, "false AS is_profile")
    )
    key_counts = aggregate(
        tagged_keys,
        [KEY],
        hcp_rows="count_if(is_profile)",
        status_rows="count_if(NOT is_profile)",
    )
    return key_counts.where("hcp_rows > 0").selectExpr(
        "*", "hcp_rows * greatest(status_rows, 1) AS silver_rows"
    )


def _get_filter_runs(activity_log: DataFrame, labels: Labels) -> DataFrame:
    """Return the activity log rows for the four filters, with their checkpoint key."""
    filters = labels.checkpoints.where(
        f"checkpoint_key IN ({', '.join(map(str, FILTER_CHECKPOINTS))})"
    )
    checkpoint_lookup = filters.selectExpr(
        "checkpoint_key", "checkpoint_name AS activity_name"
    )
    return activity_log.join(checkpoint_lookup.hint("broadcast"), "activity_name")
