"""Detect anomalous sessions to surface new abuse patterns and tracking errors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.constants import array_literal
from shoptrail.functions.kinds import (
    is_click,
    is_order,
    is_payment,
    is_search,
    has_valid_time,
)
from shoptrail.functions.numbers import DAY, MINUTE, period_index
from shoptrail.operators.sessions import roll_up_sessions
from shoptrail.runtime import materialize_with_metrics

BINS = 64
_FINDING_SCHEMA = "struct<surprise: double, reason: string, reason_value: double>"


def score_session_anomalies(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute a histogram-based outlier score (HBOS; Goldstein and Dengel 2012) for each session.

    Each feature is bucketed into log2 bins. ``score`` sums the negative log relative frequencies of the session's
    bins, so higher is more anomalous. ``reason`` and ``reason_value`` hold the name and value of the feature that
    contributes most. The model has a fixed size and is applied without a shuffle.
    """
    features = _anomaly_features()
    sessions, metrics = materialize_with_metrics(
        _build_session_features(actions, users).select(
            "session_id",
            "user_id",
            "start_time",
            *(expr.cast("double").alias(name) for name, expr in features.items()),
        ),
        total=F.count("*"),
    )
    histograms = (
        sessions.unpivot([], list(features), "trait", "value")
        .groupBy("trait", _log2_bin(F.col("value")))
        .count()
        .collect()
    )
    bin_scores = {name: [0.0] * BINS for name in features}
    for name, bin_index, count in histograms:
        bin_scores[name][bin_index] = math.log(metrics["total"] / count)

    score_cols = {name: F.col(f"{name}_surprise") for name in features}
    score_exprs = {
        f"{name}_surprise": array_literal(bin_scores[name], "double")[
            _log2_bin(F.col(name))
        ]
        for name in features
    }
    findings = (
        F.struct(score_cols[name], F.lit(name), name).cast(_FINDING_SCHEMA)
        for name in features
    )
    return (
        sessions.withColumns(score_exprs)
        .withColumns(
            {"score": sum(score_cols.values()), "finding": F.greatest(*findings)}
        )
        .select(
            "session_id",
            "user_id",
            "start_time",
            "score",
            "finding.reason",
            "finding.reason_value",
        )
    )


def _build_session_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    count_conditions = {
        "searches": is_search(),
        "clicks": is_click(),
        "orders": is_order(),
        "payments": is_payment(),
        "untimed_rows": ~has_valid_time(),
    }
    max_exprs = {
        "last_user_id": F.col("user_id"),
        "keyword_length": F.length("search_keyword"),
        "basket_size": F.size("order_product_ids"),
        "filing_delay_days": F.abs(
            F.unix_date("date") - period_index("action_time", DAY)
        ),
    }
    sessions = roll_up_sessions(
        actions,
        *(
            F.sum(condition.cast("int")).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(F.max(expr).alias(name) for name, expr in max_exprs.items()),
        (F.min("city_id") < F.max("city_id")).alias("changes_city"),
    )
    return sessions.join(
        users.select("user_id", F.lit(True).alias("registered")), "user_id", "left"
    )


def _anomaly_features() -> dict[str, Column]:
    """Return non-negative feature expressions over the session aggregates. Null means not applicable."""
    passthrough_cols = (
        *(
            "step_length",
            "visit_length",
            "searches",
            "clicks",
            "orders",
            "untimed_rows",
        ),
        *("changes_city", "keyword_length", "basket_size", "filing_delay_days"),
    )
    return {
        **{name: F.col(name) for name in passthrough_cols},
        "actions_per_minute": MINUTE
        * F.col("step_length")
        / F.greatest("visit_length", F.lit(MINUTE)),
        "payments_beyond_orders": F.greatest(
            F.col("payments") - F.col("orders"), F.lit(0)
        ),
        "changes_account": F.col("user_id") < F.col("last_user_id"),
        "unknown_user": F.col("registered").isNull(),
    }


def _log2_bin(value: Column) -> Column:
    return F.floor(F.log2(1 + F.coalesce(value, F.lit(0.0)))).cast("int")
