"""Daily data quality checks for the action log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import has_stray_piece, parse_day, parse_time
from shoptrail.schemas import ACTION_LOG, ID_LIST_COLUMNS


def audit_log(
    log: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count duplicate, malformed and late-arriving rows, and rows with unknown foreign keys, per log day.

    Rows with an invalid date are grouped under a null day. A row can fail several checks.
    """
    log_day = parse_day(F.col("date"))
    date_columns = {
        "log_day": log_day,
        "action_day": F.to_date(parse_time(F.col("action_time"))),
    }
    checks = {
        "no_session": F.col("session_id").isNull(),
        "untimed": F.col("action_day").isNull(),
        "late": F.col("action_day") < F.col("log_day"),
        "bad_lists": F.greatest(
            *(has_stray_piece(F.col(name)) for name in ID_LIST_COLUMNS)
        ),
    }
    foreign_keys = {
        "unknown_user": ("user_id", users.select("user_id")),
        "unknown_product": ("click_product_id", products.select("product_id")),
        "unknown_city": ("city_id", cities.select("city_id")),
    }
    fk_map = F.create_map(
        *(
            part
            for kind, (column, _) in foreign_keys.items()
            for part in (F.lit(kind), column)
        )
    )
    dimension_keys = (
        ids.select(F.lit(kind), "*", F.lit(True))
        for kind, (_, ids) in foreign_keys.items()
    )
    row_count = F.col("count")
    is_unknown = F.col("id").isNotNull() & F.col("known").isNull()
    metrics = {"total_rows": row_count, "repeated_rows": row_count - 1} | {
        name: F.when(failed, row_count) for name, failed in checks.items()
    }

    def sum_for_kind(column: str, kind: str, condition: Column | bool = True) -> Column:
        return F.coalesce(
            F.sum(F.when((F.col("kind") == kind) & condition, F.col(column))), F.lit(0)
        )

    # Explode each row by foreign key so the log is scanned only once. Aggregating by day and id before the join
    # avoids hot join keys.
    return (
        log.groupBy(*ACTION_LOG.columns)
        .count()
        .withColumns(date_columns)
        .withColumns(metrics)
        .select("log_day", *metrics, F.explode(fk_map).alias("kind", "id"))
        .groupBy("log_day", "kind", "id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .join(
            reduce(DataFrame.union, dimension_keys).toDF("kind", "id", "known"),
            ["kind", "id"],
            "left",
        )
        .groupBy("log_day")
        .agg(
            *(sum_for_kind(name, "unknown_city").alias(name) for name in metrics),
            *(
                sum_for_kind("total_rows", kind, is_unknown).alias(kind)
                for kind in foreign_keys
            ),
        )
    )
