"""The dashboard's five queries, in the form its users run them."""

from pyspark.sql import DataFrame

from reachline.operators.frames import aggregate, union_all
from reachline.operators.skew import repeat_rows
from reachline.reports.views import published_views
from reachline.transforms.star import Star

# Each entry is (view name, label column, measure column, sort column, WHERE clause).
_PANELS = (
    ("vw_hcp_funnel", "checkpoint_name", "hcps_at_checkpoint", "step_sequence", ""),
    (
        "vw_funnel_reconciliation",
        "from_checkpoint_name",
        "unexplained_difference",
        "from_checkpoint_key",
        "",
    ),
    (
        "vw_where_and_why_lost",
        "reason_description",
        "hcps_affected",
        "hcps_affected",
        "",
    ),
    (
        "vw_loss_root_cause_category",
        "responsible_party_type",
        "hcps_affected",
        "hcps_affected",
        "",
    ),
    (
        "vw_hcp_lineage",
        "event_status",
        "step_sequence",
        "step_sequence",
        "WHERE subscriber_key = :key",
    ),
)


def build_panels(star: Star, key: str) -> DataFrame:
    """Return ``(view_name, position, label, measure)`` for each row the dashboard would display.

    The queries have no ORDER BY, so ``position`` reflects the view's own ordering: it is the
    position of the first row returned with the same sort value. ``key`` is a bind parameter.
    """
    with published_views(star) as sql:
        panel_rows = union_all(
            sql(
                f"SELECT * FROM SEMANTIC.{view.upper()} {where_clause}", {"key": key}
            ).selectExpr(
                f"'{view}' AS view_name",
                f"{label_col} AS label",
                f"{measure_col} AS measure",
                f"{sort_col} AS sort_value",
                "monotonically_increasing_id() AS arrival",
            )
            for view, label_col, measure_col, sort_col, where_clause in _PANELS
        )
    # Pre-aggregate identical rows so window partitions stay small even for a high-volume HCP.
    group_cols = ["view_name", "sort_value", "label", "measure"]
    row_counts = aggregate(
        panel_rows, group_cols, arrival="min(arrival)", row_count="count(*)"
    )
    with_first_arrival = row_counts.selectExpr(
        "*", "min(arrival) OVER (PARTITION BY view_name, sort_value) AS due"
    )
    preceding_window = "PARTITION BY view_name ORDER BY due RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    position_expr = (
        f"1 + coalesce(sum(row_count) OVER ({preceding_window}), 0) AS position"
    )
    return repeat_rows(
        with_first_arrival.selectExpr(
            "view_name", position_expr, "label", "measure", "row_count"
        )
    )
