"""Scans, ingestion, type normalization and data quality audits for the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs import backfill, erasure, loading, session_table
from shoptrail.operators.products import with_product_status
from shoptrail.operators.quality import audit_log
from shoptrail.plans.workspace import open_workspace
from shoptrail.sources.tables import ShopTables


def action_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the action log and validate it against its declared schema.

    Fails fast on missing columns to prevent incorrect results downstream.
    """
    return ShopTables.in_folder(spark, data_dir).log


def user_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user table and validate it against its declared schema.

    Fails fast on missing columns to prevent incorrect results downstream.
    """
    return ShopTables.in_folder(spark, data_dir).users


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its status extracted from its JSON attributes.

    Reports can then group by status without parsing JSON. Status is null if the JSON is malformed or lacks the field.
    """
    return with_product_status(ShopTables.in_folder(spark, data_dir).products)


def action_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw collector lines and return each line's status and, if loaded, its parsed columns.

    This is the ingestion path for the action table. Invalid lines are quarantined with a rejection reason, so no
    data is lost.
    """
    tables, store = open_workspace(spark, data_dir)
    loading.ingest_log_lines(tables.log_lines, store)
    quarantined = (
        store.table(loading.LINE_QUARANTINE)
        .read()
        .select("line_id", F.col("reason").alias("status"))
    )
    loaded = (
        store.table(loading.LOADED_ACTIONS).read().withColumn("status", F.lit("loaded"))
    )
    return quarantined.unionByName(loaded, allowMissingColumns=True)


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with typed dates, timestamps and ID arrays, and return the stored table.

    Strings are parsed once instead of in every analysis. Malformed values become null, and no rows are dropped.
    """
    tables, store = open_workspace(spark, data_dir)
    loading.store_typed_actions(tables.log, store)
    return store.table(loading.TYPED_ACTIONS).read()


def session_table_merge(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Incrementally merge batches of the log into the session table and return the final table.

    A nightly load reads only its own log rows, even for sessions that started days earlier.
    """
    tables, store = open_workspace(spark, data_dir)
    for batch in loading.split_into_loads(tables.log, loads):
        session_table.merge_session_load(batch, store)
    return store.table(session_table.SESSIONS).read()


def late_action_backfill(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Backfill successive batches of the log into event-date partitions and return a summary per event date.

    Collectors partition rows by arrival date and sometimes write duplicates, which distorts daily metrics. The
    summary shows how much data was corrected.
    """
    tables, store = open_workspace(spark, data_dir)
    for batch in loading.split_into_loads(tables.log, loads):
        backfill.backfill_actions(batch, store)
    return backfill.summarize_backfill(store)


def guest_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute anonymous actions to the account used in the same session, then write and return the log.

    User-level reports would otherwise miss browsing before sign-in. ``basis`` records how each row was resolved.
    """
    tables, store = open_workspace(spark, data_dir)
    loading.store_resolved_actions(tables.log, tables.users, store)
    return store.table(loading.RESOLVED_ACTIONS).read()


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write actions, ad clicks and sessions partitioned by day, erase closed accounts' data, and return the audit.

    The audit has row and user counts per table and day, before and after erasure. Superseded files must still be
    purged separately.
    """
    tables, store = open_workspace(spark, data_dir)
    erasure.store_personal_data_tables(tables.log, tables.ad_clicks, store)
    erasure.erase_closed_accounts(tables.users, store)
    return erasure.latest_audit(store)


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, malformed and late rows, and rows with unmatched dimension keys, per log day.

    A spike in any count flags a faulty client, collector or dimension load before it affects reports.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return audit_log(tables.log, tables.users, tables.products, tables.cities)
