"""Worklists of the keys that the fetchers should request next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, countDistinct, isnull, lit

from tunetrail.functions.text import non_empty
from tunetrail.plans.catalog import current_artists
from tunetrail.plans.enrich import pending_isrcs
from tunetrail.plans.lookups import (
    classify_feature_responses,
    classify_recording_responses,
    summarize_attempts,
)
from tunetrail.plans.polls import explode_page_items, rejection_reason
from tunetrail.schemas import (
    ARTIST_CATALOG,
    FEATURE_RESPONSES,
    RECENT_PLAYS,
    RECORDING_RESPONSES,
    RELEASED_ISRCS,
)
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import Warehouse, read_tables


def list_pending_lookups(
    pending: DataFrame,
    recording_responses: DataFrame,
    feature_responses: DataFrame,
    released_isrcs: DataFrame,
) -> DataFrame:
    """Return the lookup keys of ``pending`` ISRCs that have no conclusive response, with their ``play_count``.

    An unresolved ISRC needs a recording lookup, and a resolved one needs a feature lookup for its MBID.
    ISRCs in ``released_isrcs`` count as resolved.
    """
    isrcs = pending.join(
        summarize_attempts(classify_recording_responses(recording_responses), "isrc"),
        "isrc",
        "left",
    )
    isrcs = isrcs.join(released_isrcs.toDF("isrc", "released_mbid"), "isrc", "left")
    isrcs = materialize(isrcs.withColumn("mbid", coalesce("released_mbid", "mbid")))
    resolved = (
        isrcs.dropna(subset="mbid")
        .groupBy("mbid")
        .agg(F.sum("play_count").alias("play_count"))
    )
    mbids = resolved.join(
        summarize_attempts(classify_feature_responses(feature_responses), "mbid"),
        "mbid",
        "left",
    )
    unresolved = isrcs.filter(isnull("mbid"))
    return _select_pending_keys(unresolved, "recording", "isrc").unionByName(
        _select_pending_keys(mbids, "feature", "mbid")
    )


def _select_pending_keys(df: DataFrame, service: str, key: str) -> DataFrame:
    return df.filter(isnull("status")).select(
        lit(service).alias("service"),
        col(key).alias("lookup_key"),
        coalesce("attempts", lit(0)).alias("attempts"),
        "play_count",
    )


def find_uncatalogued_artists(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the primary artists of valid items that are missing from the catalog, with their distinct track counts."""
    valid_items = explode_page_items(pages).filter(
        rejection_reason().isNull() & non_empty("artist_id")
    )
    polled_artists = valid_items.groupBy("artist_id").agg(
        countDistinct("track_id").alias("track_count"),
        F.min("polled_at").alias("first_polled_at"),
    )
    return polled_artists.join(current_artists(catalog), "artist_id", "left_anti")


def lookup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISRCs and MBIDs to request next, with their attempt counts and pending play counts."""
    responses = read_tables(spark, data_dir, RECORDING_RESPONSES, FEATURE_RESPONSES)
    released_isrcs = Warehouse(spark, data_dir).table(RELEASED_ISRCS).read()
    return list_pending_lookups(
        pending_isrcs(spark, data_dir), *responses, released_isrcs
    )


def uncatalogued_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled artists that have no catalog entry and should be requested next."""
    return find_uncatalogued_artists(
        *read_tables(spark, data_dir, RECENT_PLAYS, ARTIST_CATALOG)
    )
