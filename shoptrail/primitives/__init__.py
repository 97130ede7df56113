"""Joins, windows and pair generation that stay parallel under data skew.

Clickstreams always have hot keys, such as the guest account, the session id of cookieless clients or a best-selling
product. The operators use these helpers to avoid sorting or collecting all rows for a key in a single task.
"""
