"""Prepare a text corpus for language-model training: extract, archive, filter, deduplicate and tokenize.

Operators read *documents* (``doc_id``, ``text``) or *pages* (``page_id``, ``url``, ``html``). They share these rules:

* Null text is treated as empty, and text is never truncated.
* Row-wise operators return one row per input row, regardless of its id.
* Operators that compare rows require ids. They drop rows with a null id and deduplicate by id.
* Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
