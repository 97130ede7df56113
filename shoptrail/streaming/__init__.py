"""Structured Streaming jobs that incrementally update result tables.

Every ``start_*`` function returns a running ``StreamingQuery``. With ``interval`` unset it processes the available
data and stops; with an interval such as ``"30 seconds"`` it keeps running. When restarted on the same
target, it resumes from its checkpoint. Arrival order, batch boundaries and restarts do not affect results.

Late rows are always counted, so state cannot simply expire. It is kept in one of two places:

* Counters, seen click ids and session aggregates use Spark's state store, so a batch touches only its own
  keys. Set ``max_lateness`` to add a watermark that drops late rows instead of retaining old state.
* Events that a late row may need to join with are stored in Parquet tables alongside the results. A batch looks up
  only its own keys in the affected date partitions, and writes only what changed.
"""
