"""Schemas of the shop's input tables. Result table schemas are defined alongside the jobs that write them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class SchemaError(ValueError):
    """Raised when a table is missing a column required by its schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, key columns and partition column.

    With ``gather``, rows are rebalanced by the partition column before a write to avoid small files. Disable it
    for tables whose writes are small, touch few partitions or are already ordered by partition.

    Streaming deltas are summed per key, unless ``merge`` specifies another aggregate for a column, such as ``max``
    for a monotonically increasing total. ``codes`` lists string columns with a short, fixed format, such as dates.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    gather: bool = True
    merge: dict[str, str] = field(default_factory=dict, hash=False)
    codes: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def has_plain_key(self) -> bool:
        """Whether the table has a key with no free-text columns, so every database compares it as Spark does."""
        return bool(self.key) and all(
            self.types[name] != "string" or name in self.codes for name in self.key
        )

    def require_columns(self, actual_cols: list[str]) -> None:
        """Raise :class:`SchemaError` if any declared column is missing from ``actual_cols``."""
        lowercase_cols = {name.lower() for name in actual_cols}
        if missing := [name for name in self.columns if name not in lowercase_cols]:
            raise SchemaError(f"{self.name} lacks the column(s) {', '.join(missing)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, in schema order, and cast them to their declared types."""
        self.require_columns(df.columns)
        # Skip the cast for columns that already match: a redundant alias can prevent Spark from reusing a shuffle.
        actual_dtypes = set(df.dtypes)
        return df.selectExpr(
            *(
                (
                    f"`{name}`"
                    if (name, dtype) in actual_dtypes
                    else f"cast(`{name}` as {dtype}) `{name}`"
                )
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_exprs = (
            f"cast(null as {dtype}) `{name}`" for name, dtype in self.types.items()
        )
        return spark.range(0).limit(0).selectExpr(*null_exprs)


ACTION_LOG = TableSpec(
    "user_visit_action",
    """date string, user_id bigint, session_id string, page_id bigint, action_time string,
    search_keyword string, click_category_id bigint, click_product_id bigint,
    order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string,
    city_id bigint""",
)
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

LOG_LINES = TableSpec(
    "action_log_lines", "line_id bigint, file_name string, line_text string"
)
USERS = TableSpec(
    "user_info",
    "user_id bigint, username string, name string, age int, professional string, city string, sex string",
)
PRODUCTS = TableSpec(
    "product_info", "product_id bigint, product_name string, extend_info string"
)
CITIES = TableSpec(
    "city_info", "city_id bigint, city_name string, area string, area_level string"
)
TASKS = TableSpec(
    "task",
    """task_id bigint, task_name string, create_time string, start_time string, finish_time string,
    task_type string, task_status string, task_param string""",
)
AD_CLICKS = TableSpec(
    "ad_clicks",
    """click_id bigint, click_time timestamp, province string, city string, user_id bigint, ad_id bigint,
    received_time timestamp""",
)
AD_MESSAGES = TableSpec(
    "ad_click_messages", "message_id bigint, received_time timestamp, payload string"
)
BANNED_USERS = TableSpec("ad_banned_users", "user_id bigint")

INPUT_TABLES = (
    ACTION_LOG,
    LOG_LINES,
    USERS,
    PRODUCTS,
    CITIES,
    TASKS,
    AD_CLICKS,
    AD_MESSAGES,
    BANNED_USERS,
)
