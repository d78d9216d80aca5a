"""Time-based train/test split of the listening history, so models are evaluated on unseen plays."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunetrail.functions.times import timestamp_literal
from tunetrail.plans.history import with_played_instant

DEFAULT_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def split_at_cutoff(plays: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split timestamped plays into those before the cutoff and those at or after it."""
    is_before_cutoff = col("played_instant") < timestamp_literal(cutoff)
    return with_played_instant(plays).filter(is_before_cutoff), with_played_instant(
        plays
    ).filter(~is_before_cutoff)
