"""SQL access to the decoders, and the staging view of decoded transfers.

``register_decoders`` makes ``decode_uint256`` and ``decode_address_topic``
callable by name from any SQL query in the session. They are SQL functions
(``CREATE TEMPORARY FUNCTION ... RETURN <expr>``), so Catalyst inlines their
bodies: no Python runs per row and the plan keeps whole-stage code generation.

``register_staging_view`` publishes ``staging.testing_events``: for every stored
row, sender, recipient and amount. The view reads the stored table's files on
every query, so rows appended later appear without redefining it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerflow.functions.hexcodec import (
    decode_address_sql,
    decode_uint256_sql,
    payload_word_sql,
    topic_at_sql,
    uint256_digits_sql,
)

STAGING_SCHEMA = "staging"
STAGING_VIEW = "testing_events"


def register_decoders(spark: SparkSession) -> None:
    """Register ``decode_uint256(text)`` and ``decode_address_topic(text)`` for SQL users."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION uint256_word_text(word STRING) RETURNS STRING "
        f"RETURN {uint256_digits_sql('word')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION decode_uint256(hex_data STRING) RETURNS STRING "
        f"RETURN uint256_word_text({payload_word_sql('hex_data')})"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION decode_address_topic(hex_topic STRING) RETURNS STRING "
        f"RETURN {decode_address_sql('hex_topic')}"
    )


def staging_view_sql(source: str) -> str:
    """The view's query over ``source`` (a table name or a ``parquet.`path``` reference)."""
    return (
        f"SELECT {decode_address_sql(topic_at_sql('topics', 2))} AS from_address, "
        f"{decode_address_sql(topic_at_sql('topics', 3))} AS to_address, "
        f"{decode_uint256_sql('raw_data')} AS amount "
        f"FROM {source}"
    )


def register_staging_view(
    spark: SparkSession, events_path: str | None = None, location: str | None = None, table: str = "raw.events"
) -> str:
    """Create the staging schema if missing and (re)define the view over the files at ``events_path``.

    Without a path the view reads the catalog's ``table``, whatever that name shows at the
    time of each query. The view body inlines the decoders, so it does not depend on temporary
    functions. Returns the view's qualified name.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {STAGING_SCHEMA}{where}")
    name = f"{STAGING_SCHEMA}.{STAGING_VIEW}"
    source = f"parquet.`{events_path}`" if events_path else table
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {staging_view_sql(source)}")
    return name
