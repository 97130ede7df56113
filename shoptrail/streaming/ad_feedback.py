"""Apply the blacklist to the click stream as it is built.

Clicks are evaluated in broker order: by ``received_time``, then ``click_id``. The click that brings a
user's count for one ad and day to the threshold is still accepted and blocks the user; all their later
clicks are rejected. If a source delivers clicks out of order, the block is corrected retroactively.

Counts are kept in the state store. The click ledger is queried only when a count at or above the threshold
receives a click from before the user's block, which happens once per offender for in-order input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.ad_abuse import OFFENCE_THRESHOLD
from shoptrail.operators.ads import filter_complete_clicks
from shoptrail.primitives.joins import salted_join, semi_join_keys
from shoptrail.primitives.ranking import top_k_per_group
from shoptrail.runtime import cached
from shoptrail.schemas import TableSpec
from shoptrail.sinks.changes import compute_deltas
from shoptrail.sinks.folder import FolderStore, FolderTable
from shoptrail.streaming.runner import start_batches

CLICK_LEDGER = TableSpec(
    "ad_click_ledger",
    "user_id bigint, ad_id bigint, click_day date, received_time timestamp, click_id bigint",
    partition_by="click_day",
)
# Clicks can be delivered more than once; accepted_copies counts the accepted deliveries of the blocking click.
BLOCKED_USERS = TableSpec(
    "ad_blocked_user",
    "user_id bigint, blocked_at timestamp, blocking_click_id bigint, accepted_copies bigint, refused_clicks bigint",
    key=("user_id", "blocked_at", "blocking_click_id"),
)

_COUNTER_KEY = ["user_id", "ad_id", "click_day"]
_BLOCK_COLUMNS = ["blocked_at", "blocking_click_id", "accepted_copies"]


def start_blacklist_feedback(
    clicks: DataFrame,
    target: FolderStore,
    threshold: int = OFFENCE_THRESHOLD,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Block users at the click that reaches the threshold and count their later clicks as rejected."""

    def process_batch(df: DataFrame, store: FolderStore) -> None:
        ledger = store.table(CLICK_LEDGER)
        is_click = F.col("count").isNull()
        batch = df.filter(is_click).drop("count")
        offending_keys = df.filter(~is_click).select(*_COUNTER_KEY)
        _update_blocks(
            batch, offending_keys, ledger, store.table(BLOCKED_USERS), threshold
        )
        stored_arrivals = ledger.notes.get("last_arrivals", {})
        batch_arrivals = _get_last_arrival_per_day(batch)
        latest_arrivals = {
            day: max(micros, stored_arrivals.get(day, micros))
            for day, micros in batch_arrivals.items()
        }
        ledger.append(batch, last_arrivals=stored_arrivals | latest_arrivals)

    ledger_entries = CLICK_LEDGER.conform(
        filter_complete_clicks(clicks).withColumn("click_day", F.to_date("click_time"))
    )
    offending_counts = (
        ledger_entries.groupBy(*_COUNTER_KEY)
        .count()
        .filter(F.col("count") >= threshold)
    )
    combined = ledger_entries.unionByName(offending_counts, allowMissingColumns=True)
    return start_batches(
        combined, target, "ad_blacklist_feedback", process_batch, interval
    )


def summarize_feedback(target: FolderStore) -> DataFrame:
    """Return each user's accepted and rejected click counts, and the click that blocked them, if any."""
    click_counts = target.table(CLICK_LEDGER).read().groupBy("user_id").count()
    rejected_count = F.coalesce("refused_clicks", F.lit(0))
    return click_counts.join(
        target.table(BLOCKED_USERS).read(), "user_id", "left"
    ).select(
        "user_id",
        (F.col("count") - rejected_count).alias("accepted_clicks"),
        rejected_count.alias("refused_clicks"),
        "blocking_click_id",
        "blocked_at",
    )


def _get_last_arrival_per_day(batch: DataFrame) -> dict[str, int]:
    """Return the latest ``received_time``, in epoch microseconds, for each click day in the batch."""
    by_day = batch.groupBy(F.col("click_day").cast("string"))
    return dict(by_day.agg(F.max(F.unix_micros("received_time"))).collect())


def _update_blocks(
    batch: DataFrame,
    offending_keys: DataFrame,
    ledger: FolderTable,
    blocks_table: FolderTable,
    threshold: int,
) -> None:
    """Write the changes to blocks and rejected click counts for the users in the batch."""
    existing_blocks = semi_join_keys(
        blocks_table.read_before_batch(), batch, ["user_id"]
    )
    with cached(
        _find_counters_to_check(batch, offending_keys, existing_blocks)
    ) as counter_keys:
        stored_clicks = semi_join_keys(
            ledger.read_alongside(counter_keys), counter_keys, _COUNTER_KEY
        )
        detected_blocks = _find_threshold_clicks(
            stored_clicks.unionByName(
                salted_join(batch, counter_keys, _COUNTER_KEY, "left_semi")
            ),
            threshold,
        )
        with cached(_get_earliest_blocks(existing_blocks, detected_blocks)) as blocks:
            blocked_clicks = _find_blocked_clicks(batch, blocks).union(
                _find_retroactively_blocked_clicks(ledger, blocks.filter("is_new"))
            )
            # Start a new block at -accepted_copies, because the count includes those accepted deliveries.
            rejected_count = F.coalesce(
                "refused_clicks", -F.col("accepted_copies")
            ) + F.coalesce("count", F.lit(0))
            blocks_with_counts = blocks.join(
                blocked_clicks.groupBy("user_id").count(), "user_id", "left"
            )
            blocks_table.add_counts(
                compute_deltas(
                    existing_blocks,
                    blocks_with_counts.withColumn("refused_clicks", rejected_count),
                    BLOCKED_USERS,
                )
            )


def _find_counters_to_check(
    batch: DataFrame, offending_keys: DataFrame, existing_blocks: DataFrame
) -> DataFrame:
    """Return the ``offending_keys`` with a click in the batch that is not preceded by an existing block."""
    first_clicks = batch.groupBy(*_COUNTER_KEY).agg(
        F.min(F.struct("received_time", "click_id")).alias("first")
    )
    not_yet_blocked = F.col("blocked_at").isNull() | (
        F.col("first") <= F.struct("blocked_at", "blocking_click_id")
    )
    return (
        first_clicks.join(offending_keys, _COUNTER_KEY)
        .join(existing_blocks, "user_id", "left")
        .filter(not_yet_blocked)
        .select(*_COUNTER_KEY)
    )


def _get_earliest_blocks(
    existing_blocks: DataFrame, detected_blocks: DataFrame
) -> DataFrame:
    """Return each user's earliest block. Ties prefer the existing block, which holds the rejected click count."""
    earliest = F.min(
        F.struct(
            *_BLOCK_COLUMNS,
            F.col("refused_clicks").isNull().alias("is_new"),
            "refused_clicks",
        )
    )
    candidates = existing_blocks.unionByName(detected_blocks, allowMissingColumns=True)
    return (
        candidates.groupBy("user_id")
        .agg(earliest.alias("block"))
        .select("user_id", "block.*")
    )


def _find_retroactively_blocked_clicks(
    ledger: FolderTable, new_blocks: DataFrame
) -> DataFrame:
    """Return the user id of each stored click at or after a new block. In-order input needs no ledger read."""
    last_arrivals = ledger.notes.get("last_arrivals", {})
    first_block_micros = (
        new_blocks.agg(F.min(F.unix_micros("blocked_at"))).first()[0]
        if last_arrivals
        else None
    )
    days = [
        day
        for day, micros in last_arrivals.items()
        if first_block_micros is not None and micros >= first_block_micros
    ]
    return (
        _find_blocked_clicks(ledger.read_before_batch(days), new_blocks)
        if days
        else new_blocks.select("user_id").limit(0)
    )


def _find_threshold_clicks(clicks: DataFrame, threshold: int) -> DataFrame:
    """Return the click that reaches the threshold for each user, ad and day."""
    delivery_count = F.count("*").over(Window.partitionBy(*_COUNTER_KEY, "click_id"))
    return (
        top_k_per_group(
            clicks, _COUNTER_KEY, ["received_time", "click_id"], threshold, rank="turn"
        )
        .withColumn("accepted_copies", delivery_count)
        .filter(F.col("turn") == threshold)
        .select("user_id", "received_time", "click_id", "accepted_copies")
        .toDF("user_id", *_BLOCK_COLUMNS)
    )


def _find_blocked_clicks(clicks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the user id of each click at or after that user's blocking click, including duplicates."""
    at_or_after_block = F.struct("received_time", "click_id") >= F.struct(
        "blocked_at", "blocking_click_id"
    )
    return (
        salted_join(clicks, blocks.select("user_id", *_BLOCK_COLUMNS), ["user_id"])
        .filter(at_or_after_block)
        .select("user_id")
    )
