"""Analyses implemented as DataFrame transformations.

An argument named ``log`` is the raw action log, with timestamps and id lists as strings. One named
``actions`` is its typed form, from :func:`shoptrail.operators.actions.normalize_actions` or from the
table that :func:`shoptrail.jobs.loading.store_typed_actions` writes.

Some operators trigger Spark jobs eagerly, to detect skewed keys or to materialize a reused intermediate result.
"""
