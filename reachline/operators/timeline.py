"""Skew-tolerant window functions over each key's ordered rows.

A standard window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
ordered slices instead. The window is evaluated within each slice, and a one-row summary per slice
carries state across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from reachline.operators.frames import aggregate
from reachline.operators.numbering import SLICE_COLUMN, assign_range_slices
from reachline.operators.skew import HotKeys, get_max_splits
from reachline.sources.scratch import materialize

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowScan:
    """SQL templates for a window function of ``value`` that can be computed slice by slice.

    ``function`` is applied to the rows within a slice and again to the per-slice ``summary``
    values; ``combine`` merges the two results. ``running`` functions take a window frame.
    """

    value: str
    function: str
    summary: str
    combine: str = "coalesce({own}, {carried})"
    running: bool = False

    def over(self, value: str, window: str, frame: str) -> str:
        call = self.function.format(value=value)
        return f"{call} OVER ({window} {frame if self.running else ''})"


def running_total(value: str) -> WindowScan:
    """Build a scan for the sum of ``value`` through the current row, treating null as 0."""
    return WindowScan(
        f"coalesce({value}, 0)",
        function="sum({value})",
        summary="sum({value})",
        combine="{own} + coalesce({carried}, 0)",
        running=True,
    )


def forward_fill(value: str) -> WindowScan:
    """Build a scan for the last non-null ``value`` up to and including the current row."""
    return WindowScan(
        value,
        function="last({value}, true)",
        summary="max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
        running=True,
    )


def lag_value(value: str) -> WindowScan:
    """Build a scan for the previous row's ``value``. Nullable values must be wrapped in a struct."""
    return WindowScan(
        value, function="lag({value})", summary="max_by({value}, {position})"
    )


def lead_value(value: str) -> WindowScan:
    """Build a scan for the next row's ``value``. Nullable values must be wrapped in a struct."""
    return WindowScan(
        value, function="lead({value})", summary="min_by({value}, {position})"
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and ordered by ``order``, ascending with nulls first."""

    key: str
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        hot: HotKeys | None = None,
    ) -> "Timeline":
        """Build a timeline, separating rows with hot keys into range-partitioned slices.

        Pass ``hot`` if the same hot keys can be detected on a cheaper DataFrame.
        """
        hot = HotKeys.of(df, [key]) if hot is None else hot
        if not hot:
            return cls(key, tuple(order_by), df)
        num_slices = min(sum(hot.parts.values()), get_max_splits(df.sparkSession))
        sliced = materialize(
            assign_range_slices(df.where(hot.is_hot), [key, *order_by], num_slices)
        )
        return cls(key, tuple(order_by), df.where(f"NOT {hot.is_hot}"), sliced)

    def scan(self, **scans: WindowScan) -> "Timeline":
        """Add one window function column per keyword argument."""
        window = self._window(self.key)
        window_exprs = [
            f"{s.over(s.value, window, _FRAME_THROUGH_CURRENT_ROW)} AS {name}"
            for name, s in scans.items()
        ]
        return self._apply(
            lambda df: df.selectExpr("*", *window_exprs),
            lambda df: self._scan_slices(df, scans),
        )

    def where(self, condition: str) -> "Timeline":
        """Filter rows by ``condition``; later scans see only the remaining rows."""

        def filter_rows(df: DataFrame) -> DataFrame:
            return df.where(condition)

        return self._apply(filter_rows, filter_rows)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added by scans."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(SLICE_COLUMN))

    def _apply(
        self,
        transform_whole: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> "Timeline":
        sliced = None if self.sliced is None else transform_sliced(self.sliced)
        return replace(self, whole=transform_whole(self.whole), sliced=sliced)

    def _window(self, *partition_by: str) -> str:
        return (
            f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(self.order)}"
        )

    def _scan_slices(
        self, sliced: DataFrame, scans: dict[str, WindowScan]
    ) -> DataFrame:
        sort_key = f"struct({', '.join(self.order)})"
        summaries = aggregate(
            sliced,
            [f"{self.key} AS _key", f"{SLICE_COLUMN} AS _index"],
            **{
                name: s.summary.format(value=s.value, position=sort_key)
                for name, s in scans.items()
            },
        )
        summary_window = "PARTITION BY _key ORDER BY _index"
        carryover = summaries.selectExpr(
            "_key",
            "_index",
            *(
                f"{s.over(name, summary_window, _FRAME_BEFORE_CURRENT_ROW)} AS _carried_{name}"
                for name, s in scans.items()
            ),
        )
        slice_window = self._window(self.key, SLICE_COLUMN)
        window_exprs = [
            s.combine.format(
                own=s.over(s.value, slice_window, _FRAME_THROUGH_CURRENT_ROW),
                carried=f"_carried_{name}",
            )
            + f" AS {name}"
            for name, s in scans.items()
        ]
        # Safe to broadcast: slices are ranges, so there are at most (slices + keys) summary rows.
        join_condition = expr(f"{self.key} <=> _key AND {SLICE_COLUMN} = _index")
        return sliced.join(broadcast(carryover), join_condition).selectExpr(
            *sliced.columns, *window_exprs
        )
