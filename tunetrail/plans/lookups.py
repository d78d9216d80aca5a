"""Parse and classify responses from the two lookup services.

The recording service maps an ISRC to MBIDs, and the feature service maps an MBID to classifier results.
A key may be requested many times. Its earliest non-retryable response determines the outcome. Throttled
responses and successful responses with a malformed body are retryable.
"""

from __future__ import annotations

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    get,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from tunetrail.functions.bodies import parse_json_object
from tunetrail.functions.text import empty_to_null
from tunetrail.functions.times import utc_date
from tunetrail.operators.ranking import first_per_key
from tunetrail.schemas import (
    FEATURE_BODY,
    FEATURE_RESPONSES,
    RECORDING_BODY,
    RECORDING_RESPONSES,
)
from tunetrail.sources.warehouse import read_tables

OK = HTTPStatus.OK.value
NOT_FOUND = HTTPStatus.NOT_FOUND.value
THROTTLED = HTTPStatus.TOO_MANY_REQUESTS.value

# Transient HTTP statuses. Add 500, 502 and 503 to avoid recording outages as permanent lookup failures.
RETRY_STATUSES = (THROTTLED,)


def parse_response_body(schema: StructType) -> Column:
    """Parse the JSON body of a successful response; return null for other statuses and malformed bodies."""
    return when(col("status") == OK, parse_json_object(col("body"), schema))


def _is_retryable(retry_statuses: Sequence[int]) -> Column:
    return col("status").isin(*retry_statuses) | (
        (col("status") == OK) & col("document").isNull()
    )


def classify_recording_responses(
    responses: DataFrame, retry_statuses: Sequence[int] = RETRY_STATUSES
) -> DataFrame:
    """Assign each recording response an ``outcome``: retry, failed, no_id, or resolved with the best match's ``mbid``."""
    recordings = col("document.recordings")
    mbid = empty_to_null(get(recordings, 0)["id"])
    outcome = (
        when(_is_retryable(retry_statuses), "retry")
        .when(mbid.isNotNull(), "resolved")
        .when(size(recordings) > 0, "no_id")
        .otherwise("failed")
    )
    return responses.withColumn("document", parse_response_body(RECORDING_BODY)).select(
        "isrc",
        "response_id",
        "fetched_at",
        outcome.alias("outcome"),
        "status",
        mbid.alias("mbid"),
    )


def classify_feature_responses(
    responses: DataFrame, retry_statuses: Sequence[int] = RETRY_STATUSES
) -> DataFrame:
    """Assign each feature response an ``outcome``: retry, invalid, error, or data with its seven feature columns."""
    outcome = (
        when(_is_retryable(retry_statuses), "retry")
        .when(col("status") == OK, "data")
        .when(col("status") == NOT_FOUND, "invalid")
        .otherwise("error")
    )
    results = col("document.highlevel")
    return responses.withColumn("document", parse_response_body(FEATURE_BODY)).select(
        "mbid",
        "response_id",
        "fetched_at",
        outcome.alias("outcome"),
        "status",
        results["danceability"]["value"].alias("danceability"),
        results["voice_instrumental"]["value"].alias("instrumentality"),
        results["voice_instrumental"]["probability"]
        .cast("float")
        .alias("instrumentality_prob"),
        results["gender"]["value"].alias("gender"),
        results["gender"]["probability"].cast("float").alias("gender_prob"),
        results["timbre"]["value"].alias("timbre"),
        results["tonal_atonal"]["value"].alias("tonality"),
    )


def deciding(routed: DataFrame, key: str) -> DataFrame:
    """Return each key's earliest non-retryable response, or a ``retry`` row with a null status if there is none."""
    is_retry = col("outcome") == "retry"
    deduplicated = first_per_key(routed, [key], [is_retry, "fetched_at", "response_id"])
    return deduplicated.withColumn("status", when(~is_retry, col("status")))


def summarize_attempts(routed: DataFrame, key: str) -> DataFrame:
    """Return each key's outcome, as selected by :func:`deciding`, and its number of ``attempts``."""
    attempt_counts = routed.groupBy(key).agg(
        countDistinct("response_id").alias("attempts")
    )
    return (
        deciding(routed, key)
        .drop("response_id", "fetched_at")
        .join(attempt_counts, key)
    )


def count_responses(
    recording_responses: DataFrame, feature_responses: DataFrame
) -> DataFrame:
    """Count distinct responses and keys per service and UTC day, with responses split into five categories."""

    def categorize_responses(responses: DataFrame, service: str, key: str) -> DataFrame:
        category = (
            when(parse_response_body(StructType()).isNotNull(), "good")
            .when(col("status") == OK, "broken")
            .when(col("status") == THROTTLED, "throttled")
            .when(col("status") == NOT_FOUND, "not_found")
            .otherwise("other_errors")
        )
        return responses.select(
            lit(service).alias("service"),
            utc_date("fetched_at").alias("fetch_date"),
            col(key).alias("key"),
            "response_id",
            category.alias("kind"),
        )

    all_responses = categorize_responses(
        recording_responses, "recording", "isrc"
    ).unionByName(categorize_responses(feature_responses, "feature", "mbid"))
    categories = ("good", "broken", "throttled", "not_found", "other_errors")
    return (
        all_responses.distinct()
        .groupBy("service", "fetch_date")
        .agg(
            count("*").alias("responses"),
            countDistinct("key").alias("key_count"),
            *(
                count_if(col("kind") == category).alias(category)
                for category in categories
            ),
        )
    )


def recording_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested ISRC as resolved, failed, no_id or retry."""
    return summarize_attempts(
        classify_recording_responses(
            *read_tables(spark, data_dir, RECORDING_RESPONSES)
        ),
        "isrc",
    )


def feature_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested MBID by response status and flatten its classifier results."""
    classified = classify_feature_responses(
        *read_tables(spark, data_dir, FEATURE_RESPONSES)
    )
    return deciding(classified, "mbid").drop("response_id", "fetched_at")


def lookup_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, malformed, throttled, not-found and failed responses per lookup service and day."""
    return count_responses(
        *read_tables(spark, data_dir, RECORDING_RESPONSES, FEATURE_RESPONSES)
    )
