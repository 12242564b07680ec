"""Split a recorded topic into batches for replay in the original arrival order."""

from collections.abc import Sequence
from datetime import datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from candlewright.functions import clock

_CUTOFF_QUANTILE_ACCURACY = 1000


def split_by_arrival_time(
    messages: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split messages by arrival time. A message exactly at a cutoff goes into the later batch."""
    sent_at = col("sent_at")
    return [
        messages.filter(
            sent_at >= clock.timestamp_literal(start) if start else lit(True)
        ).filter(sent_at < clock.timestamp_literal(end) if end else lit(True))
        for start, end in pairwise([None, *cutoffs, None])
    ]


def get_last_day_cutoffs(messages: DataFrame, time_of_day: time) -> list[datetime]:
    """Return one cutoff at ``time_of_day`` on the last arrival date, or none for empty input."""
    last_arrival = messages.agg(F.max("sent_at")).first()[0]
    return [datetime.combine(last_arrival.date(), time_of_day)] if last_arrival else []


def get_even_cutoffs(messages: DataFrame, num_batches: int) -> list[datetime]:
    """Return cutoffs that split messages into batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = messages.agg(
        percentile_approx("sent_at", quantiles, _CUTOFF_QUANTILE_ACCURACY)
    ).first()[0]
    return sorted(set(cutoffs or []))
