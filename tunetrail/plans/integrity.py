"""Key constraint, referential integrity and identity checks across the landed input and the stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    transform,
    when,
)

from tunetrail.functions.text import non_empty
from tunetrail.operators.constraints import (
    KeyCheck,
    violation_conditions,
    violation_aggregates,
    compute_key_stats,
    find_missing_parent_keys,
)
from tunetrail.operators.graphs import find_connected_components
from tunetrail.operators.joins import lookup, union_by_name
from tunetrail.plans.lookups import NOT_FOUND, OK, THROTTLED, parse_response_body
from tunetrail.schemas import (
    ARTIST_CATALOG,
    ARTIST_DATA,
    AUDIO_FEATURES,
    FAILED_ISRCS,
    FEATURE_RESPONSES,
    GENRES,
    INVALID_MBIDS,
    PLAYS,
    RECENT_PLAYS,
    RECORDING_BODY,
    RECORDING_RESPONSES,
    SONG_DATA,
    STORED_TABLES,
    TableSpec,
)
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import Warehouse, read_tables

TableReader = Callable[[TableSpec], DataFrame]

# (child table, join column, parent table) for each foreign key between stored tables.
FOREIGN_KEYS = (
    (PLAYS, "track_id", SONG_DATA),
    (SONG_DATA, "artist_id", ARTIST_DATA),
    (GENRES, "artist_id", ARTIST_DATA),
    (AUDIO_FEATURES, "isrc", SONG_DATA),
    (FAILED_ISRCS, "isrc", SONG_DATA),
    (INVALID_MBIDS, "isrc", SONG_DATA),
)


def extract_candidate_keys(read_table: TableReader) -> dict[TableSpec, DataFrame]:
    """Return the keys that the landed rows would insert into each table if nothing were filtered out."""
    pages = read_table(RECENT_PLAYS)

    def explode_item_values(values: Column, name: str) -> DataFrame:
        page_values = pages.select(
            "poll_id", "listener_id", values.alias("values")
        ).distinct()
        return page_values.select("listener_id", explode("values").alias(name))

    def select_response_keys(
        response_spec: TableSpec, key: str, condition: Column
    ) -> DataFrame:
        return (
            read_table(response_spec)
            .filter(condition)
            .select("response_id", key)
            .distinct()
            .select(key)
        )

    first_artist_ids = transform(
        "items.track.artists", lambda artists: get(artists, 0)["id"]
    )
    catalog_artists = (
        read_table(ARTIST_CATALOG)
        .select("request_id", "artists")
        .distinct()
        .select(inline("artists"))
    )
    status = col("status")
    return {
        PLAYS: explode_item_values(col("items.played_at"), "played_at"),
        SONG_DATA: explode_item_values(col("items.track.id"), "track_id").select(
            "track_id"
        ),
        ARTIST_DATA: explode_item_values(first_artist_ids, "artist_id").select(
            "artist_id"
        ),
        GENRES: catalog_artists.select(
            col("id").alias("artist_id"), explode("genres").alias("genre")
        ),
        AUDIO_FEATURES: select_response_keys(FEATURE_RESPONSES, "mbid", status == OK),
        FAILED_ISRCS: select_response_keys(
            RECORDING_RESPONSES, "isrc", ~status.isin(OK, THROTTLED)
        ),
        INVALID_MBIDS: select_response_keys(
            FEATURE_RESPONSES, "mbid", status == NOT_FOUND
        ),
    }


def compute_candidate_key_stats(read_table: TableReader) -> DataFrame:
    """Compute statistics for each table's candidate keys against its stored keys, tagged with ``table_name``."""
    checks = (
        KeyCheck(spec.name, keys.columns, keys, read_table(spec))
        for spec, keys in extract_candidate_keys(read_table).items()
    )
    return compute_key_stats(checks).withColumnRenamed("check", "table_name")


def list_violations(key_stats: DataFrame) -> DataFrame:
    """Return one row per key and violated ``rule``."""
    violated_rules = array(
        *(
            when(is_violated, rule)
            for rule, is_violated in violation_conditions().items()
        )
    )
    return key_stats.select(
        "table_name", explode(violated_rules).alias("rule"), "key", "copies"
    ).dropna(subset="rule")


def count_violations(key_stats: DataFrame) -> DataFrame:
    """Return violation totals per stored table, including tables with no candidate keys."""
    table_names = explode(lit([spec.name for spec in STORED_TABLES])).alias(
        "table_name"
    )
    return (
        union_by_name([key_stats, key_stats.sparkSession.range(1).select(table_names)])
        .groupBy("table_name")
        .agg(*violation_aggregates())
    )


def find_orphans(read_table: TableReader) -> DataFrame:
    """Find the values of each foreign key's ``child_column`` that are missing from its parent table."""
    return union_by_name(
        find_missing_parent_keys(read_table(child), read_table(parent), column).select(
            lit(f"{child.name}.{column}").alias("child_column"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )


def build_identity_edges(
    responses: DataFrame, features: DataFrame, invalid_mbids: DataFrame
) -> DataFrame:
    """Return the distinct (ISRC, MBID) pairs from stored rows and from every recording in the responses."""
    response_edges = responses.select(
        "isrc",
        explode(parse_response_body(RECORDING_BODY)["recordings"]["id"]).alias("mbid"),
    )
    edges = union_by_name(
        df.select("isrc", "mbid") for df in (response_edges, features, invalid_mbids)
    )
    return edges.filter(non_empty("isrc") & non_empty("mbid")).distinct()


def group_identities(edges: DataFrame) -> DataFrame:
    """Label each ISRC in ``edges`` with the minimum ISRC and the size of its connected component.

    Each MBID is first replaced by its minimum ISRC. Most MBIDs have only one ISRC, so the connected
    components search runs on a small fraction of the edges.
    """
    edges = materialize(edges)
    edges_with_anchor = lookup(
        edges, edges.groupBy("mbid").agg(F.min("isrc").alias("anchor")), "mbid"
    )
    components = find_connected_components(
        edges_with_anchor.select(col("isrc").alias("a"), col("anchor").alias("b"))
    )

    members = (
        edges_with_anchor.groupBy("isrc")
        .agg(count_if(col("isrc") == col("anchor")).alias("anchored_mbids"))
        .join(components.withColumnRenamed("node", "isrc"), "isrc", "left")
        .withColumn("group_isrc", coalesce("root", "isrc"))
    )
    members = materialize(members)
    group_sizes = members.groupBy("group_isrc").agg(
        count("*").alias("isrc_count"), F.sum("anchored_mbids").alias("mbid_count")
    )
    return lookup(members, group_sizes, "group_isrc").select(
        "isrc", "group_isrc", "isrc_count", "mbid_count"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values in the stored tables that have no matching parent row."""
    return find_orphans(Warehouse(spark, data_dir).read)


def recording_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ISRCs that are connected by shared MBIDs, directly or transitively."""
    tables = read_tables(
        spark, data_dir, RECORDING_RESPONSES, AUDIO_FEATURES, INVALID_MBIDS
    )
    return group_identities(build_identity_edges(*tables))
