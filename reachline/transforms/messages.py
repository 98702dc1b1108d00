"""Message-level transforms. A message is one mailing to one subscriber, deduplicated across loads."""

from pyspark.sql import DataFrame

from reachline.model.feeds import KEY
from reachline.operators.frames import aggregate, union_all

MESSAGE_KEY = ("job_id", KEY)


def get_first_sends(sends: DataFrame) -> DataFrame:
    """Return each message's earliest send time as ``sent_at``, ignoring null keys and timestamps."""
    valid_sends = sends.selectExpr(*MESSAGE_KEY, "event_date").dropna()
    return aggregate(valid_sends, MESSAGE_KEY, sent_at="min(event_date)")


def compute_message_flags(sends: DataFrame, /, **responses: DataFrame) -> DataFrame:
    """Return each sent message with ``sent_at`` and one boolean column per keyword argument.

    Each flag indicates whether that response table has a row for the message. A single aggregation
    over the union of all tables avoids one join per table.
    """
    events = union_all(
        [
            sends.selectExpr(*MESSAGE_KEY, "0 AS origin", "event_date"),
            *(
                response_df.selectExpr(*MESSAGE_KEY, f"{source_index} AS origin")
                for source_index, response_df in enumerate(responses.values(), 1)
            ),
        ]
    )
    messages = aggregate(
        events.dropna(subset=MESSAGE_KEY),
        MESSAGE_KEY,
        was_sent="bool_or(origin = 0)",
        sent_at="min(event_date)",
        **{
            name: f"bool_or(origin = {source_index})"
            for source_index, name in enumerate(responses, 1)
        },
    )
    return messages.where("was_sent").drop("was_sent")
