"""Compute each HCP's outcome at each of the nine funnel checkpoints.

Checkpoint rows repeat: one per list membership, journey entry, send or open. They are therefore
represented as *counts*, ``(subscriber_key, checkpoint_key, reason_key, event_status, row_count)``.
Every feed is pre-aggregated by key before it is joined, so a key with a billion sends is one row in
a join, and the many-to-many join of memberships and journeys becomes a multiplication. Reports sum
the counts; only outputs that need individual rows expand them, as their last step.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from reachline.model.checkpoints import Checkpoint, Reason
from reachline.model.feeds import KEY
from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.operators.frames import aggregate, union_all
from reachline.operators.skew import repeat_rows
from reachline.sources.raw import RawTables
from reachline.transforms import outcomes, silver
from reachline.transforms.outcomes import (
    EVENT_COUNT_FEEDS,
    JOURNEY_COUNT_CONDITIONS,
    READY_ROWS,
    Outcome,
)
from reachline.transforms.silver import HAS_KEY, IS_NULL_KEY

OUTCOME_COLUMNS = ("checkpoint_key", "reason_key", "event_status")


@dataclass(frozen=True)
class Funnel:
    """Funnel computed from current, conformed profiles (keyed and null-key) and other ``feeds``.

    Only the key, list status and journey status columns are read from those feeds.
    """

    profiles: DataFrame
    keyless_profiles: DataFrame
    feeds: RawTables
    rules: EligibilityRules = DEFAULT_RULES
    checkpoints: tuple[Checkpoint, ...] = tuple(Checkpoint)
    reasons: tuple[Reason, ...] = tuple(Reason)

    @classmethod
    def from_raw(
        cls, raw: RawTables, rules: EligibilityRules = DEFAULT_RULES
    ) -> "Funnel":
        """Build the funnel directly from raw tables."""
        profiles = raw.profiles
        return cls(
            silver.get_latest_profiles(profiles),
            silver.keyless_profiles(profiles),
            raw,
            rules,
        )

    @classmethod
    def from_current(
        cls, profiles: DataFrame, feeds: RawTables, rules: EligibilityRules
    ) -> "Funnel":
        """Build the funnel from profiles that are already conformed and deduplicated."""
        return cls(profiles.where(HAS_KEY), profiles.where(IS_NULL_KEY), feeds, rules)

    def at(self, *checkpoints: Checkpoint) -> "Funnel":
        """Filter the funnel to the given checkpoints. Feeds they do not need are not read."""
        return replace(self, checkpoints=checkpoints)

    def lost_for(self, *reasons: Reason) -> "Funnel":
        """Filter the funnel to the given drop-off reasons. Feeds they do not need are not read."""
        return replace(self, reasons=reasons)

    def counts(self) -> DataFrame:
        """Return one row per key and outcome, partitioned by key."""
        return _union_nonzero_counts(
            *self._audience_counts(), *self._journey_counts(), *self._event_counts()
        )

    def flag_counts(self) -> DataFrame:
        """Return ``counts`` with each journey status reduced to its flag, which saves a pass."""
        return _union_nonzero_counts(
            *self._audience_counts(with_journeys=True), *self._event_counts()
        )

    def totals(self) -> DataFrame:
        """Return flag counts without the key, for summing. Opens and clicks then need no shuffle."""
        event_counts = self._event_counts(engagement_by=f"string(NULL) AS {KEY}")
        return _union_nonzero_counts(
            *self._audience_counts(with_journeys=True), *event_counts
        ).drop(KEY)

    def rows(self) -> DataFrame:
        """Expand the counts into individual checkpoint rows, including duplicates."""
        return repeat_rows(self.counts())

    @cached_property
    def audience(self) -> DataFrame:
        """Profiles with eligibility, total (``lists``) and held (``held_rows``) list counts."""
        membership_counts = aggregate(
            self.feeds.memberships.withColumn("is_held", outcomes.is_held(self.rules)),
            [KEY],
            listed="count(*)",
            held="count_if(is_held)",
        )
        eligibility = outcomes.with_eligibility(self.profiles, self.rules)
        return _join_by_key(eligibility, membership_counts, "left").selectExpr(
            "* EXCEPT (listed, held)",
            "coalesce(listed, 0) AS lists",
            "coalesce(held, 0) AS held_rows",
        )

    def _chosen(self, candidates: Iterable[Outcome]) -> list[Outcome]:
        return [
            o
            for o in candidates
            if o.checkpoint in self.checkpoints and o.reason in self.reasons
        ]

    def _audience_counts(self, with_journeys: bool = False) -> Iterator[DataFrame]:
        if with_journeys and self._chosen(outcomes.JOURNEY_FLAG_OUTCOMES):
            selected = self._chosen(
                outcomes.AUDIENCE_OUTCOMES + outcomes.JOURNEY_FLAG_OUTCOMES
            )
            key_counts = _join_by_key(self.audience, self._journey_tallies(), "left")
            yield outcomes.explode_outcomes(key_counts, [KEY], selected)
        elif selected := self._chosen(outcomes.AUDIENCE_OUTCOMES):
            yield outcomes.explode_outcomes(self.audience, [KEY], selected)
        if selected := self._chosen(outcomes.NULL_KEY_OUTCOMES):
            eligibility = outcomes.with_eligibility(self.keyless_profiles, self.rules)
            yield outcomes.aggregate_outcomes(eligibility, [KEY], selected)

    def _journey_counts(self) -> Iterator[DataFrame]:
        if self._chosen(outcomes.JOURNEY_FLAG_OUTCOMES):
            entries = aggregate(
                self.feeds.journeys, [KEY, "journey_status"], entries="count(*)"
            )
            yield compute_journey_counts(self.audience, entries)

    def _event_counts(self, engagement_by: str = KEY) -> Iterator[DataFrame]:
        for candidates, group_by in (
            (outcomes.DELIVERY_OUTCOMES, KEY),
            (outcomes.ENGAGEMENT, engagement_by),
        ):
            if selected := self._chosen(candidates):
                yield outcomes.explode_outcomes(
                    self._event_tallies(selected, group_by), [KEY], selected
                )

    def _journey_tallies(self) -> DataFrame:
        entries = self.feeds.journeys.withColumnRenamed(
            "journey_status", "event_status"
        )
        agg_exprs = {
            name: f"count_if({condition})"
            for name, condition in JOURNEY_COUNT_CONDITIONS.items()
        }
        return aggregate(entries, [KEY], **agg_exprs)

    def _event_tallies(self, selected: Iterable[Outcome], group_by: str) -> DataFrame:
        count_columns = sorted(
            {column for outcome in selected for column in outcome.needs}
        )
        events = union_all(
            self.feeds[EVENT_COUNT_FEEDS[feed_column]].selectExpr(
                KEY,
                *(
                    f"{int(column == feed_column)}L AS {column}"
                    for column in count_columns
                ),
            )
            for feed_column in count_columns
        )
        return aggregate(
            events, [group_by], **{column: f"sum({column})" for column in count_columns}
        )


def compute_journey_counts(audience: DataFrame, entries: DataFrame) -> DataFrame:
    """Multiply each key's journey ``entries`` by its ready row count, keeping the raw status."""
    return _join_by_key(audience, entries, "inner").selectExpr(
        KEY,
        f"{Checkpoint.JOURNEY}L AS checkpoint_key",
        f"{Reason.NONE}L AS reason_key",
        "journey_status AS event_status",
        f"{READY_ROWS} * entries AS row_count",
    )


def _union_nonzero_counts(*dfs: DataFrame) -> DataFrame:
    return union_all(dfs).where("row_count > 0")


def _join_by_key(profiles: DataFrame, key_counts: DataFrame, how: str) -> DataFrame:
    # Both sides scale with the audience, and a sort-merge join keeps the result partitioned by key.
    return profiles.join(key_counts.hint("merge"), KEY, how)
