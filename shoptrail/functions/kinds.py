"""Action type predicates for typed log rows. There is no type column: a row can match several types, or none."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_valid_time() -> Column:
    """Check whether the row has a valid action timestamp."""
    return F.col("action_time").isNotNull()


def has_session() -> Column:
    return F.col("session_id").isNotNull()


def has_user() -> Column:
    return F.col("user_id").isNotNull()


def is_page_view() -> Column:
    """Check whether the row has the session id, page id and timestamp required for a session's page path."""
    return has_session() & F.col("page_id").isNotNull() & has_valid_time()


def is_search() -> Column:
    return F.col("search_keyword").isNotNull()


def is_click() -> Column:
    return F.col("click_product_id").isNotNull()


def is_category_click() -> Column:
    """Check for a click with a category. A category alone is not a click: legacy clients repeat it on later rows."""
    return is_click() & F.col("click_category_id").isNotNull()


def is_order() -> Column:
    return (F.size("order_category_ids") > 0) | (F.size("order_product_ids") > 0)


def is_payment() -> Column:
    return (F.size("pay_category_ids") > 0) | (F.size("pay_product_ids") > 0)
