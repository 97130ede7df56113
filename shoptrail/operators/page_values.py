"""Page value attribution using an absorbing Markov chain fitted to observed page transitions.

Paths are truncated after their first payment. That view transitions to the absorbing state "paid", and the last
view of any other path to "left". Transition probabilities are the observed frequencies of each page's outcomes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.kinds import is_payment
from shoptrail.operators.pages import PATH_ORDER, page_views
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.primitives.sequences import with_next_in_slices
from shoptrail.runtime import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

PAGES_PER_BLOCK = 512
PROBABILITY_EPSILON = 1e-16


def payment_probability(actions: DataFrame) -> DataFrame:
    """Compute the payment probability and expected page views of a random walk starting at each page."""
    pages, visits = _fit_markov_chain(actions)
    return _compute_page_values(pages, visits).select(
        "page_id", "views", "pay_probability", "expected_views"
    )


def removal_effect(actions: DataFrame) -> DataFrame:
    """Compute each page's removal effect: the fraction of payments lost if all its visitors exited there.

    Only walks that reach the page and would have gone on to pay are lost, so the chain is solved once for
    all pages. The probability of reaching a page is its expected visits from the start of a path, divided by
    its expected visits when starting at the page itself.
    """
    pages, visits = _fit_markov_chain(actions)
    # Every path starts once and ends once, so the expected visits equal the observed views per path,
    # and the baseline payment probability equals the observed fraction of paths with a payment.
    path_count, payment_count = pages.agg(F.sum("ends"), F.sum("payments")).first()
    lost_payments = F.col("views") / F.col("own_visits") * F.col("pay_probability")
    return _compute_page_values(pages, visits).select(
        "page_id",
        F.lit(payment_count / path_count if path_count else 0.0).alias(
            "base_probability"
        ),
        (lost_payments / payment_count if payment_count else F.lit(0.0)).alias(
            "removal_effect"
        ),
    )


def _fit_markov_chain(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-page totals and the fundamental matrix: expected ``visits`` to ``to_page`` from ``from_page``."""
    outcomes = materialize(_count_outcomes(actions))
    is_terminal = F.col("to_page").isNull()
    pages, metrics = materialize_with_metrics(
        outcomes.groupBy(F.col("from_page").alias("page_id")).agg(
            F.sum("moves").alias("views"),
            F.sum(F.when(is_terminal, F.col("moves")).otherwise(0)).alias("ends"),
            F.sum(F.when(F.col("pays"), F.col("moves")).otherwise(0)).alias("payments"),
        ),
        pages=F.count("*"),
    )
    transition_probs = (
        outcomes.filter(~is_terminal)
        .join(pages.select(F.col("page_id").alias("from_page"), "views"), "from_page")
        .select(
            "from_page", "to_page", (F.col("moves") / F.col("views")).alias("visits")
        )
    )
    return pages, _expected_visits(
        pages,
        transition_probs,
        blocks=math.ceil(metrics["pages"] / PAGES_PER_BLOCK) + 1,
    )


def _count_outcomes(actions: DataFrame) -> DataFrame:
    """Count transitions (``moves``) per page and outcome. This is the only step whose cost grows with traffic."""
    views = page_views(actions, is_payment().alias("pays"))
    return (
        find_heavy_sessions(actions)
        .route(
            views,
            whole=_truncate_paths_at_payment,
            split=_truncate_heavy_paths_at_payment,
        )
        .groupBy(
            F.col("page_id").alias("from_page"),
            F.col("next_page_id").alias("to_page"),
            "pays",
        )
        .agg(F.sum("copies").alias("moves"))
    )


def _truncate_paths_at_payment(views: DataFrame) -> DataFrame:
    """Return each view up to and including its session's first payment, with the next page id."""
    path_window = Window.partitionBy("session_id").orderBy(*PATH_ORDER, F.desc("pays"))
    paid_before = (
        F.count_if("pays").over(path_window.rowsBetween(Window.unboundedPreceding, -1))
        > 0
    )
    next_page = F.when(~F.col("pays"), F.lead("page_id").over(path_window))
    return (
        views.withColumns({"paid_before": paid_before, "next_page_id": next_page})
        .filter(~F.col("paid_before"))
        .select("page_id", "next_page_id", "pays", F.lit(1).alias("copies"))
    )


def _truncate_heavy_paths_at_payment(views: DataFrame) -> DataFrame:
    """Truncate paths like :func:`_truncate_paths_at_payment`, without sorting an entire session in one partition.

    There are few heavy sessions, so their cutoffs are broadcast.
    """
    sort_key = F.struct(*PATH_ORDER)
    cutoffs = (
        views.filter("pays").groupBy("session_id").agg(F.min(sort_key).alias("cut"))
    )
    truncated_views = (
        views.join(F.broadcast(cutoffs), "session_id", "left")
        .filter(F.col("cut").isNull() | (sort_key <= F.col("cut")))
        .select(
            "session_id", *PATH_ORDER, sort_key.eqNullSafe(F.col("cut")).alias("pays")
        )
    )
    # Keep only one of the views tied at the cutoff, because the payment sorts first among them.
    return (
        with_next_in_slices(truncated_views, ["session_id"], PATH_ORDER)
        .filter(~F.col("pays") | F.col("next_page_id").isNull())
        .select("page_id", "next_page_id", "pays", "copies")
    )


def _compute_page_values(pages: DataFrame, visits: DataFrame) -> DataFrame:
    payment_probs = pages.select(
        F.col("page_id").alias("to_page"),
        (F.col("payments") / F.col("views")).alias("pays"),
    )
    page_values = (
        visits.join(payment_probs, "to_page")
        .groupBy(F.col("from_page").alias("page_id"))
        .agg(
            F.least(F.sum(F.col("visits") * F.col("pays")), F.lit(1.0)).alias(
                "pay_probability"
            ),
            F.sum("visits").alias("expected_views"),
            F.max(
                F.when(F.col("from_page") == F.col("to_page"), F.col("visits"))
            ).alias("own_visits"),
        )
    )
    return pages.join(page_values, "page_id")


def _expected_visits(
    pages: DataFrame, transition_probs: DataFrame, blocks: int
) -> DataFrame:
    """Compute the fundamental matrix ``I + Q + Q^2 + ...`` by repeated squaring.

    No subtraction is involved, so entries for unreachable pages stay exactly 0.

    One table holds the partial sum and the next power of ``Q``, flagged by ``is_power``. Multiplying both by that
    power doubles the number of terms covered. Adding one term at a time would take one pass per view in the longest
    walk, which can mean millions when a crawler loops over pages that nobody else visits.
    """
    is_power = F.col("is_power")
    identity = pages.select("page_id", "page_id", F.lit(1.0), F.lit(False))
    next_entries = transition_probs.withColumn("is_power", F.lit(True)).union(identity)
    entries = identity
    while True:
        previous_entries = entries
        entries, metrics = materialize_with_metrics(
            next_entries, mass=F.sum(F.when(is_power, F.col("visits")))
        )
        release_scratch_tables(previous_entries)
        if (metrics["mass"] or 0) <= PROBABILITY_EPSILON:
            return entries.filter(~is_power).drop("is_power")
        terms = _multiply_blocks(entries.filter(is_power), entries, blocks).unionByName(
            entries.filter(~is_power)
        )
        next_entries = terms.groupBy("from_page", "to_page", "is_power").agg(
            F.sum("visits").alias("visits")
        )


def _multiply_blocks(left: DataFrame, right: DataFrame, blocks: int) -> DataFrame:
    """Multiply ``left`` by both matrices in ``right``, returning partial products for the caller to sum.

    Each cogroup multiplies one block from each side.
    """
    row_block, col_block = (
        F.pmod(F.hash(page_col), F.lit(blocks)) for page_col in ("from_page", "to_page")
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def multiply_block_pair(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        inner_pages = np.union1d(left_block["to_page"], right_block["from_page"])
        from_pages, left_rows = np.unique(left_block["from_page"], return_inverse=True)
        to_pages, right_cols = np.unique(right_block["to_page"], return_inverse=True)
        lhs = np.zeros((len(from_pages), len(inner_pages)))
        rhs = np.zeros((2, len(inner_pages), len(to_pages)))
        lhs[left_rows, np.searchsorted(inner_pages, left_block["to_page"])] = (
            left_block["visits"]
        )
        right_matrix_ids = np.asarray(right_block["is_power"], int)
        rhs[
            right_matrix_ids,
            np.searchsorted(inner_pages, right_block["from_page"]),
            right_cols,
        ] = right_block["visits"]
        product = lhs @ rhs
        matrix_ids, rows, cols = nonzero_indices = np.nonzero(product)
        names = ["from_page", "to_page", "visits", "is_power"]
        return pa.table(
            [
                from_pages[rows],
                to_pages[cols],
                product[nonzero_indices],
                matrix_ids == 1,
            ],
            names=names,
        )

    block_keys = ["row_block", "via_block", "column_block"]
    left_df = left.withColumns(
        {"row_block": row_block, "via_block": col_block}
    ).withColumn("column_block", all_blocks)
    right_df = right.withColumns(
        {"via_block": row_block, "column_block": col_block}
    ).withColumn("row_block", all_blocks)
    cogrouped = left_df.groupBy(*block_keys).cogroup(
        right_df.toDF(*right_df.columns).groupBy(*block_keys)
    )
    return cogrouped.applyInArrow(
        multiply_block_pair,
        "from_page bigint, to_page bigint, visits double, is_power boolean",
    )
