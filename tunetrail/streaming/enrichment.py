"""Streaming join of recording lookups and feature lookups, which can arrive in any order.

The earliest response determines a key's outcome, but it may arrive last. A joined row can therefore be updated or
retracted, which a stream-stream join cannot express, so the deciding responses are kept in state tables instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif
from pyspark.sql.streaming import StreamingQuery

from tunetrail.operators.joins import lookup, union_by_name
from tunetrail.plans.lookups import (
    deciding,
    classify_feature_responses,
    classify_recording_responses,
)
from tunetrail.schemas import (
    BIGINT,
    FEATURE_RESPONSES,
    TIMESTAMP,
    INT,
    RECORDING_RESPONSES,
    TEXT,
    TableSpec,
    record,
)
from tunetrail.session import run_concurrently
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import Warehouse
from tunetrail.streaming.results import UpsertTable
from tunetrail.streaming.runner import for_each_batch, replay_unordered
from tunetrail.streaming.state import BucketedState

_RESPONSE_FIELDS = {
    "response_id": BIGINT,
    "fetched_at": TIMESTAMP,
    "outcome": TEXT,
    "status": INT,
}

RECORDING_OUTCOMES = TableSpec(
    "recording_answers", record(isrc=TEXT, **_RESPONSE_FIELDS, mbid=TEXT), key=("isrc",)
)
FEATURE_OUTCOMES = TableSpec(
    "feature_answers",
    record(mbid=TEXT, **_RESPONSE_FIELDS, danceability=TEXT, timbre=TEXT),
    key=("mbid",),
)
# Reverse index from each MBID to every ISRC that any response has resolved to it.
MBID_MAPPINGS = TableSpec(
    "mbid_claims", record(mbid=TEXT, isrc=TEXT), key=("mbid", "isrc")
)
PAIRED_LOOKUPS = TableSpec(
    "paired_lookups",
    record(isrc=TEXT, mbid=TEXT, outcome=TEXT, danceability=TEXT, timbre=TEXT),
    key=("isrc",),
)


def update_pairs(
    warehouse: Warehouse, responses: DataFrame, number: int, folder: str
) -> None:
    """Add the classified responses of micro-batch ``number`` to the state and recompute the join for affected ISRCs."""
    recording_state = BucketedState(
        warehouse, RECORDING_OUTCOMES, "isrc", partial(deciding, key="isrc")
    )
    feature_state = BucketedState(
        warehouse, FEATURE_OUTCOMES, "mbid", partial(deciding, key="mbid")
    )
    mapping_state = BucketedState(
        warehouse,
        MBID_MAPPINGS,
        "mbid",
        lambda df: df.select("mbid", "isrc").dropna().distinct(),
    )
    responses = materialize(responses, folder)
    is_recording = col("service") == RECORDING_OUTCOMES.name
    new_recordings = responses.filter(is_recording)
    new_features = responses.filter(~is_recording)
    state_updates = {
        recording_state: new_recordings,
        mapping_state: new_recordings,
        feature_state: new_features,
    }
    run_concurrently(
        warehouse.spark,
        (partial(state.add, df, number) for state, df in state_updates.items()),
    )

    affected_isrcs = materialize(
        union_by_name([new_recordings, mapping_state.matching(new_features)]).select(
            "isrc"
        ),
        folder,
    )
    current_recordings = materialize(
        recording_state.matching(affected_isrcs).select("isrc", "mbid"), folder
    )
    resolved = current_recordings.dropna(subset="mbid")
    feature_outcomes = feature_state.matching(resolved)
    outcome = coalesce(nullif("outcome", lit("retry")), lit("waiting"))
    paired = lookup(resolved, feature_outcomes, "mbid", "left").withColumn(
        "outcome", outcome
    )
    UpsertTable(warehouse, PAIRED_LOOKUPS).revise(
        number, paired, withdrawn=current_recordings.filter(isnull("mbid"))
    )


def start_pairing(
    landing: LandingZone, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains ``paired_lookups``: one row per resolved ISRC with its feature lookup outcome."""
    streams_by_service = {
        RECORDING_OUTCOMES.name: classify_recording_responses(
            landing.stream(RECORDING_RESPONSES)
        ),
        FEATURE_OUTCOMES.name: classify_feature_responses(
            landing.stream(FEATURE_RESPONSES)
        ),
    }
    responses = union_by_name(
        df.withColumn("service", lit(service))
        for service, df in streams_by_service.items()
    )
    return for_each_batch(
        responses,
        partial(update_pairs, warehouse),
        warehouse,
        PAIRED_LOOKUPS.name,
        interval,
    )


def stream_enrichment(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Replay recording and feature responses out of order and return the latest row for each resolved ISRC."""
    warehouse = replay_unordered(
        spark, data_dir, [RECORDING_RESPONSES, FEATURE_RESPONSES], start_pairing, parts
    )
    return UpsertTable(warehouse, PAIRED_LOOKUPS).compact()
