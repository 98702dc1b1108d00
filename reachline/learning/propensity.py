"""Estimate the probability that a message is opened or bounces.

The model is a hierarchical beta-binomial, fitted by empirical Bayes. Each recipient's rate is
shrunk toward the rate of their segment, which is shrunk toward the overall rate. The strength of
the recipient-level shrinkage is estimated from the variance between recipients. Fitting takes a
fixed number of aggregations, regardless of the size of the history.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from reachline.functions.addresses import mail_domain
from reachline.functions.times import timestamp_literal
from reachline.model.feeds import BOUNCES, KEY, OPENS, Feed
from reachline.operators.frames import aggregate
from reachline.operators.skew import HotKeys, salted_join
from reachline.sources.raw import RawTables
from reachline.sources.scratch import materialize
from reachline.transforms import silver
from reachline.transforms.messages import compute_message_flags

# Cap each recipient's weight in pooled rates so that a high-volume recipient, such as a monitoring
# mailbox, cannot dominate them.
_CAPPED_MESSAGE_WEIGHT = "least(messages, 20)"
# Weight of the overall rate as the prior for a segment's rate, in messages.
_SEGMENT_PRIOR_WEIGHT = 100
# Bounds on the intraclass correlation, which cannot be estimated reliably from short histories.
_MIN_CORRELATION, _MAX_CORRELATION = 0.02, 0.8


@dataclass(frozen=True)
class RateModel:
    """A ``score`` per known key, a fallback rate for unseen keys, and the prior weight in messages."""

    scores: DataFrame
    overall_rate: float
    prior_messages: float

    def predict(
        self, messages: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add a ``score`` column to a DataFrame that has a subscriber key."""
        return salted_join(messages, self.scores, [KEY], "left", hot_keys).selectExpr(
            *messages.columns, f"coalesce(score, {self.overall_rate}D) AS score"
        )


def fit(outcomes: DataFrame, segments: DataFrame) -> RateModel:
    """Fit the model on message outcomes ``(subscriber_key, hit)`` and one ``segment`` per known key."""
    history = aggregate(outcomes, [KEY], messages="count(*)", hits="count_if(hit)")
    recipients = materialize(
        history.join(segments, KEY, "full").fillna(
            {"messages": 0, "hits": 0, "segment": ""}
        )
    )
    # Decimal sums do not depend on the order of addition, which keeps the fit deterministic.
    weighted_rate_sum = f"sum(CAST({_CAPPED_MESSAGE_WEIGHT} * try_divide(hits, messages) AS decimal(20, 12)))"
    pair_hit_rate = "try_divide(hits, messages) * try_divide(hits - 1, messages - 1)"
    multi_message_filter = "FILTER (WHERE messages > 1)"
    moments = aggregate(
        recipients,
        [],
        overall=f"double(coalesce({weighted_rate_sum}, 0) + 1) / (coalesce(sum({_CAPPED_MESSAGE_WEIGHT}), 0) + 2)",
        single=f"double({weighted_rate_sum} {multi_message_filter}) / sum({_CAPPED_MESSAGE_WEIGHT}) {multi_message_filter}",
        paired=f"double(sum(CAST({_CAPPED_MESSAGE_WEIGHT} * {pair_hit_rate} AS decimal(20, 12))))"
        f" / sum({_CAPPED_MESSAGE_WEIGHT}) {multi_message_filter}",
    ).first()
    prior_weight = _estimate_prior_weight(moments.single, moments.paired)

    segment_rates = aggregate(
        recipients,
        ["segment"],
        rate=f"(double(coalesce({weighted_rate_sum}, 0)) + {_SEGMENT_PRIOR_WEIGHT * moments.overall}D)"
        f" / (sum({_CAPPED_MESSAGE_WEIGHT}) + {_SEGMENT_PRIOR_WEIGHT})",
    )
    scores = salted_join(recipients, segment_rates, ["segment"]).selectExpr(
        KEY, f"(hits + {prior_weight}D * rate) / (messages + {prior_weight}D) AS score"
    )
    return RateModel(scores, moments.overall, prior_weight)


def score_open_propensity(raw: RawTables, cutoff: datetime) -> DataFrame:
    """Score messages sent at or after ``cutoff``, using opens and profiles loaded before it."""
    profiles = silver.get_latest_profiles(_filter_loaded_before(raw, cutoff).profiles)
    segments = profiles.selectExpr(
        KEY, "lower(concat_ws('/', hcp_tier, specialty)) AS segment"
    )
    return _backtest(raw, OPENS, segments, cutoff).withColumnRenamed("hit", "opened")


def score_bounce_risk(raw: RawTables, cutoff: datetime) -> DataFrame:
    """Score messages sent at or after ``cutoff``, using bounces and addresses loaded before it."""
    contacts = silver.get_latest_contacts(_filter_loaded_before(raw, cutoff).contacts)
    segments = contacts.selectExpr(KEY, f"{mail_domain('email_address')} AS segment")
    return _backtest(raw, BOUNCES, segments, cutoff).withColumnRenamed("hit", "bounced")


def _backtest(
    raw: RawTables, response_feed: Feed, segments: DataFrame, cutoff: datetime
) -> DataFrame:
    def build_outcomes(tables: RawTables) -> DataFrame:
        return compute_message_flags(tables.sends, hit=tables[response_feed]).where(
            "sent_at IS NOT NULL"
        )

    model = fit(build_outcomes(_filter_loaded_before(raw, cutoff)), segments)
    holdout_df = (
        build_outcomes(raw)
        .where(f"sent_at >= {timestamp_literal(cutoff)}")
        .drop("sent_at")
    )
    return model.predict(holdout_df, HotKeys.of(raw.sends.where(silver.HAS_KEY), [KEY]))


def _filter_loaded_before(raw: RawTables, cutoff: datetime) -> RawTables:
    return RawTables(
        lambda feed: raw[feed].where(f"load_timestamp < {timestamp_literal(cutoff)}")
    )


def _estimate_prior_weight(
    hit_rate: float | None, pair_hit_rate: float | None
) -> float:
    """Estimate the prior weight by the method of moments.

    ``hit_rate`` is the probability that one message is a hit, and ``pair_hit_rate`` is the
    probability that two messages to the same recipient are both hits.
    """
    if hit_rate is None or not 0 < hit_rate < 1:
        return 2.0
    correlation = (pair_hit_rate - hit_rate**2) / (hit_rate * (1 - hit_rate))
    return 1 / min(max(correlation, _MIN_CORRELATION), _MAX_CORRELATION) - 1
