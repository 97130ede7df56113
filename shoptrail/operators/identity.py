"""Identity resolution: attribute anonymous actions to a user who was signed in during the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_session
from shoptrail.functions.text import parse_time
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.primitives.joins import as_of_join, salted_join
from shoptrail.runtime import materialize

GUEST_NAME = "guest"
# The session id that all clients without cookies send.
SHARED_SESSION_ID = "0" * 32


def resolve_guests(
    log: DataFrame,
    users: DataFrame,
    guest_name: str = GUEST_NAME,
    shared_session: str = SHARED_SESSION_ID,
) -> DataFrame:
    """Add ``resolved_user_id`` and its resolution method, ``basis``, to every log row.

    Signed-in rows keep their user id (``own``). Anonymous rows (null or guest user) take the id from the session's
    latest signed-in row at or before their timestamp (``earlier``), falling back to the next one (``later``). Ties
    go to the smallest user id. The basis is ``none`` for anonymous rows that have no match, have no valid timestamp
    or belong to the shared session.

    Only anonymous rows eligible for resolution are shuffled with all their columns, and only their sessions are sorted.
    """
    guests = materialize(
        users.filter(F.col("username") == guest_name).select(
            "user_id", F.lit(True).alias("_guest")
        )
    )
    enriched_log = log.join(guests, "user_id", "left").withColumns(
        {
            "own": F.when(F.col("_guest").isNull(), F.col("user_id")),
            "_time": parse_time(F.col("action_time")),
        }
    )
    join_keys = ["session_id", "_time"]
    negated_time = F.timestamp_seconds(-F.unix_seconds("_time"))
    has_valid_session = has_session() & ~F.col("session_id").eqNullSafe(shared_session)
    is_eligible = F.col("own").isNull() & has_valid_session & F.col("_time").isNotNull()
    eligible_rows = materialize(enriched_log.filter(is_eligible))

    signed_in_rows = enriched_log.filter(
        F.col("own").isNotNull() & has_valid_session
    ).select(*join_keys, "own")
    eligible_sessions = eligible_rows.select("session_id").distinct()
    heavy_keys = find_heavy_sessions(log.filter(has_valid_session))
    session_users = materialize(
        salted_join(
            signed_in_rows,
            eligible_sessions.hint("shuffle_hash"),
            ["session_id"],
            "left_semi",
            heavy_keys,
        )
        .groupBy(*join_keys)
        .agg(F.min("own").alias("own"))
    ).withColumn("_backwards", negated_time)

    user_lookup = (
        eligible_rows.select(*join_keys)
        .distinct()
        .withColumn("_backwards", negated_time)
    )
    for basis, time_col in (("earlier", "_time"), ("later", "_backwards")):
        candidates = session_users.dropna().withColumnRenamed("own", basis)
        user_lookup = as_of_join(
            user_lookup, candidates, ["session_id"], time_col, basis, heavy_keys
        ).drop("copies")
    resolved_rows = salted_join(eligible_rows, user_lookup, join_keys, "left")
    basis_cols = ("own", "earlier", "later")
    return resolved_rows.unionByName(
        enriched_log.filter(~is_eligible), allowMissingColumns=True
    ).select(
        *log.columns,
        F.coalesce(*basis_cols).alias("resolved_user_id"),
        F.coalesce(
            *(F.when(F.col(basis).isNotNull(), basis) for basis in basis_cols),
            F.lit("none"),
        ).alias("basis"),
    )
