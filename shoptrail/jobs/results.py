"""Result tables for analysis tasks. Each has ``task_id`` as its first column and is overwritten per task."""

from __future__ import annotations

from shoptrail.functions.buckets import LENGTH_BUCKETS
from shoptrail.operators.actions import DETAIL_COLUMNS
from shoptrail.schemas import ACTION_LOG, TableSpec


def _task_table_spec(name: str, ddl: str) -> TableSpec:
    return TableSpec(
        name, f"task_id bigint, {ddl}", partition_by="task_id", gather=False
    )


_DETAIL_DDL = ", ".join(f"{name} {ACTION_LOG.types[name]}" for name in DETAIL_COLUMNS)
_RATIOS_DDL = ", ".join(f"{bucket.name}_ratio double" for bucket in LENGTH_BUCKETS)

SESSION_STATS = _task_table_spec(
    "session_aggr_stat", f"session_count bigint, {_RATIOS_DDL}"
)
SESSION_SAMPLE = _task_table_spec(
    "session_random_extract",
    "session_id string, start_time string, search_keywords string, click_category_ids string",
)
SESSION_DETAIL = _task_table_spec("session_detail", _DETAIL_DDL)
COHORT_SESSIONS = _task_table_spec(
    "cohort_session",
    """session_id string, user_id bigint, age int, professional string, city string, sex string,
    start_time timestamp, visit_length bigint, step_length bigint""",
)
COHORT_DETAIL = _task_table_spec("cohort_detail", _DETAIL_DDL)
TOP_CATEGORIES = _task_table_spec(
    "top10_category",
    "rank int, category_id bigint, click_count bigint, order_count bigint, pay_count bigint",
)
TOP_SESSIONS = _task_table_spec(
    "top10_category_session",
    """category_rank int, category_id bigint, session_rank int, session_id string, user_id bigint,
    click_count bigint""",
)
TOP_SESSION_DETAIL = _task_table_spec("top10_session_detail", _DETAIL_DDL)
CATEGORY_LIFT = _task_table_spec(
    "cohort_category_lift",
    """category_id bigint, cohort_sessions bigint, other_sessions bigint, cohort_share double, other_share double,
    lift double, z_score double""",
)
PAGE_CONVERSION = _task_table_spec(
    "page_split_convert_rate",
    "step int, from_page bigint, to_page bigint, from_views bigint, transitions bigint, convert_rate double",
)
PAGE_DETOURS = _task_table_spec(
    "page_flow_detour",
    "step int, from_page bigint, to_page bigint, rank int, went_to bigint, views bigint, share double",
)
AREA_PRODUCTS = _task_table_spec(
    "area_top3_product",
    """area string, area_level string, rank int, product_id bigint, city_infos string, click_count bigint,
    product_name string, product_status string""",
)
TASK_OUTCOMES = _task_table_spec(
    "task_outcome",
    """outcome string, session_count bigint, action_count bigint, visit_seconds bigint,
    sample_sessions bigint, reason string""",
)
