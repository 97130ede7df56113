"""Scoring, clustering and forecasting models.

Models that take a ``cutoff`` train on events before that UTC timestamp and predict from the cutoff onward.
Known outcomes are returned alongside the predictions so that accuracy can be evaluated.
"""
