"""CLI command handlers and the context that resolves options into sources, a target and job parameters."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail import schemas
from shoptrail.jobs import (
    ad_totals,
    backfill,
    erasure,
    loading,
    publishing,
    reports,
    session_table,
)
from shoptrail.jobs.backlog import run_session_backlog
from shoptrail.operators.actions import has_valid_date, normalize_actions
from shoptrail.operators.tasks import Task, load_task
from shoptrail.plans import available_queries
from shoptrail.runtime import build_session
from shoptrail.sinks import ResultStore
from shoptrail.sinks.database import DatabaseStore
from shoptrail.sinks.folder import FolderStore, FolderTable
from shoptrail.sources.database import Database
from shoptrail.sources.streams import stream_topic
from shoptrail.sources.tables import Location, ShopTables
from shoptrail.streaming import (
    ad_counts,
    ad_feedback,
    ad_intake,
    browsing,
    follow_ups,
    sessions,
)


class UsageError(ValueError):
    """Raised when the command-line options are invalid for the selected job."""


class CommandContext:
    """Lazily resolves the Spark session, sources, target and job settings from the command-line options."""

    def __init__(self, options: Namespace) -> None:
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"shoptrail {self.options.command}")

    @cached_property
    def tables(self) -> ShopTables:
        overrides = {
            name: self.location(location) for name, location in self.options.source
        }
        if self.options.data:
            return ShopTables.in_folder(self.spark, self.options.data, **overrides)
        return ShopTables.in_catalog(self.spark, self.options.catalog, **overrides)

    @property
    def target(self) -> ResultStore:
        sink = self.location(self.options.target)
        return (
            DatabaseStore(self.spark, sink)
            if isinstance(sink, Database)
            else FolderStore(self.spark, sink)
        )

    @property
    def folder(self) -> FolderStore:
        if not isinstance(self.target, FolderStore):
            raise UsageError(
                "this command needs a folder as its target; publish the table to a database from there"
            )
        return self.target

    @property
    def stored_table(self) -> FolderTable:
        if not self.folder.has(self.options.table):
            raise UsageError(
                f"there is no table {self.options.table} in {self.folder.path}"
            )
        return self.folder.open(self.options.table)

    @property
    def task(self) -> Task:
        if self.options.task_id is None:
            raise UsageError("this job needs --task-id")
        return load_task(self.tables.tasks, self.options.task_id)

    @property
    def load(self) -> DataFrame:
        """The action log rows to load: the selected dates, rows without a valid date, or the full log."""
        if self.options.undated:
            return self.tables.log.filter(~has_valid_date())
        if not self.options.dates:
            return self.tables.log
        return self.tables.log.filter(
            F.col("date").isin([day.isoformat() for day in self.options.dates])
        )

    @property
    def clicks(self) -> DataFrame:
        """The stream of ad clicks."""
        return (
            ad_intake.clicks_from_messages(self.messages)
            if self.options.kafka
            else self.follow(schemas.AD_CLICKS)
        )

    @property
    def messages(self) -> DataFrame:
        """The stream of raw ad messages."""
        if self.options.kafka:
            return stream_topic(
                self.spark, *self.options.kafka, **dict(self.options.source_option)
            )
        return self.follow(schemas.AD_MESSAGES)

    @property
    def actions(self) -> DataFrame:
        """The stream of typed actions."""
        return normalize_actions(self.follow(schemas.ACTION_LOG))

    def follow(self, spec: schemas.TableSpec) -> DataFrame:
        return self.tables.stream(spec, **dict(self.options.source_option))

    def location(self, raw_location: str) -> Location:
        if not raw_location.startswith("jdbc:"):
            return raw_location
        options_file = self.options.database_options
        return Database(
            raw_location,
            json.loads(options_file.read_text(), parse_int=str) if options_file else {},
        )

    def call(self, job: Callable[..., Any], *args: object) -> Any:
        """Call a job with the supplied settings as keyword arguments, raising ``UsageError`` for unsupported ones."""
        kwargs = {
            name: value
            for name in self.options.settings
            if (value := getattr(self.options, name)) is not None
        }
        if unsupported := sorted(
            kwargs.keys() - inspect.signature(job).parameters.keys()
        ):
            raise UsageError(
                f"--{unsupported[0].replace('_', '-')} does not apply to this job"
            )
        return job(*args, **kwargs)

    def start(
        self, job: Callable[..., StreamingQuery], *inputs: object
    ) -> StreamingQuery:
        return self.call(job, *inputs, self.folder)

    def serve(
        self, job: Callable[..., StreamingQuery], *inputs: object
    ) -> StreamingQuery:
        """Start a streaming query that can write to either a folder or a database."""
        if isinstance(self.target, FolderStore):
            return self.start(job, *inputs)
        if not self.options.progress:
            raise UsageError("a stream into a database needs --progress")
        return self.call(job, *inputs, replace(self.target, path=self.options.progress))


TASK_JOBS: dict[str, Callable[..., object]] = {
    "session-report": reports.run_session_report,
    "session-stats": reports.run_session_stats,
    "session-sample": reports.run_session_sample,
    "cohort-sessions": reports.run_cohort_sessions,
    "cohort-export": reports.run_cohort_export,
    "top-categories": reports.run_top_categories,
    "top-sessions": reports.run_top_sessions,
    "category-lift": reports.run_category_lift,
    "page-conversion": reports.run_page_conversion,
    "page-detours": reports.run_page_detours,
    "area-products": reports.run_area_products,
}

LOADS: dict[str, Callable[[CommandContext], object]] = {
    "log-lines": lambda run: loading.ingest_log_lines(run.tables.log_lines, run.folder),
    "typed-actions": lambda run: loading.store_typed_actions(run.load, run.folder),
    "clean-actions": lambda run: backfill.backfill_actions(run.load, run.folder),
    "sessions": lambda run: session_table.merge_session_load(run.load, run.folder),
    "resolved-actions": lambda run: loading.store_resolved_actions(
        run.tables.log, run.tables.users, run.folder
    ),
    "personal-tables": lambda run: erasure.store_personal_data_tables(
        run.tables.log, run.tables.ad_clicks, run.folder
    ),
    "ad-totals": lambda run: ad_totals.store_city_totals(
        run.tables.ad_clicks, run.folder
    ),
    "ad-bans": lambda run: ad_totals.apply_bans(
        run.tables.ad_clicks, run.tables.banned_users, run.folder
    ),
    "ad-audiences": lambda run: ad_totals.store_daily_audiences(
        run.tables.ad_clicks, run.folder
    ),
}

STREAMS: dict[str, Callable[[CommandContext], StreamingQuery]] = {
    "ad-dashboard": lambda run: run.serve(
        ad_intake.start_ad_dashboard, run.messages, run.tables.banned_users
    ),
    "ad-report": lambda run: run.serve(
        ad_counts.start_ad_report, run.clicks, run.tables.banned_users
    ),
    "ad-blacklist": lambda run: run.start(
        ad_counts.start_blacklist, run.clicks, run.tables.banned_users
    ),
    "ad-feedback": lambda run: run.start(
        ad_feedback.start_blacklist_feedback, run.clicks
    ),
    "ad-messages": lambda run: run.start(
        ad_intake.start_message_decoding, run.messages
    ),
    "ad-archive": lambda run: run.start(ad_intake.start_click_archive, run.clicks),
    "ad-dedup": lambda run: run.start(ad_intake.start_click_dedup, run.clicks),
    "ad-user-counts": lambda run: run.serve(ad_counts.start_user_counts, run.clicks),
    "ad-city-totals": lambda run: run.serve(
        ad_counts.start_city_totals, run.clicks, run.tables.banned_users
    ),
    "ad-leaders": lambda run: run.serve(
        ad_counts.start_province_leaders, run.clicks, run.tables.banned_users
    ),
    "ad-trend": lambda run: run.serve(
        ad_counts.start_minute_trend, run.clicks, run.tables.banned_users
    ),
    "ad-trailing-hour": lambda run: run.serve(
        ad_counts.start_trailing_hour, run.clicks
    ),
    "ad-late-split": lambda run: run.start(ad_counts.start_late_split, run.clicks),
    "ad-conversions": lambda run: run.start(
        follow_ups.start_ad_conversions, run.clicks, run.actions
    ),
    "session-stats": lambda run: run.start(sessions.start_session_stats, run.actions),
    "user-visits": lambda run: run.start(sessions.start_user_visits, run.actions),
    "category-leaders": lambda run: run.start(
        browsing.start_category_leaders, run.actions
    ),
    "unpaid-orders": lambda run: run.start(follow_ups.start_unpaid_orders, run.actions),
    "page-conversion": lambda run: run.start(
        browsing.start_page_conversion, run.follow(schemas.ACTION_LOG), [run.task]
    ),
}


def run_task(run: CommandContext) -> None:
    """Run one analysis task and store its results."""
    run.call(TASK_JOBS[run.options.job], run.options.task_id, run.tables, run.target)


def run_backlog(run: CommandContext) -> None:
    """Run all unfinished session tasks."""
    run.call(run_session_backlog, run.tables, run.target)


def run_load(run: CommandContext) -> None:
    """Bring a stored table up to date."""
    LOADS[run.options.table](run)


def run_erasure(run: CommandContext) -> None:
    """Erase closed accounts from the stored tables and list the folders to purge."""
    if missing := [
        spec.name
        for spec in erasure.PERSONAL_DATA_TABLES
        if not run.folder.has(spec.name)
    ]:
        raise UsageError(f"there is no table {missing[0]} in {run.folder.path}")
    for folder in erasure.erase_closed_accounts(run.tables.users, run.folder):
        print(folder)


def run_stream(run: CommandContext) -> None:
    """Keep tables current from a stream."""
    STREAMS[run.options.job](run).awaitTermination()


def list_queries(_: CommandContext) -> None:
    """List the ready-made queries and what they return."""
    for name, query in available_queries().items():
        print(f"{name:<28} {inspect.getdoc(query).splitlines()[0]}")


def run_query(run: CommandContext) -> None:
    """Run a ready-made query."""
    _write_or_show(
        run.call(available_queries()[run.options.name], run.spark, run.options.data),
        run.options.output,
    )


def show_table(run: CommandContext) -> None:
    """Read a stored table."""
    _write_or_show(run.stored_table.read(), run.options.output)


def compact_table(run: CommandContext) -> None:
    """Merge a stored table's small files and list its outdated folders."""
    table = run.stored_table
    table.compact()
    for folder in table.outdated_folders():
        print(folder)


def publish_table(run: CommandContext) -> None:
    """Make a stored table available in a catalog or database."""
    sink = run.location(run.options.to)
    if isinstance(sink, Database):
        publishing.publish_to_database(
            run.stored_table, DatabaseStore(run.spark, sink), run.options.partitions
        )
    elif run.options.partitions:
        raise UsageError("--partitions applies only to a database")
    else:
        publishing.publish_to_catalog(run.stored_table, sink)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
