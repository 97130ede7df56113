"""Duration and depth buckets for session reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bucket:
    """An inclusive range of a session metric; ``high`` is None for the final, unbounded bucket."""

    measure: str
    label: str
    low: int
    high: int | None

    @property
    def name(self) -> str:
        return f"{self.measure}_{self.label}"

    def holds_session(self) -> Column:
        value = F.col(self.measure)
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )

    def count(self) -> Column:
        """Return an aggregate expression that counts the sessions in the bucket."""
        return F.count_if(self.holds_session()).alias(self.name)


# Seconds from first to last action. Zero-duration sessions fall outside all of these buckets.
VISIT_BUCKETS = (
    Bucket("visit_length", "1s_3s", 1, 3),
    Bucket("visit_length", "4s_6s", 4, 6),
    Bucket("visit_length", "7s_9s", 7, 9),
    Bucket("visit_length", "10s_30s", 10, 30),
    Bucket("visit_length", "30s_60s", 31, 60),
    Bucket("visit_length", "1m_3m", 61, 180),
    Bucket("visit_length", "3m_10m", 181, 600),
    Bucket("visit_length", "10m_30m", 601, 1800),
    Bucket("visit_length", "30m", 1801, None),
)

# Number of rows in the session.
STEP_BUCKETS = (
    Bucket("step_length", "1_3", 1, 3),
    Bucket("step_length", "4_6", 4, 6),
    Bucket("step_length", "7_9", 7, 9),
    Bucket("step_length", "10_30", 10, 30),
    Bucket("step_length", "30_60", 31, 60),
    Bucket("step_length", "60", 61, None),
)

LENGTH_BUCKETS = VISIT_BUCKETS + STEP_BUCKETS
