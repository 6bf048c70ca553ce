"""Forecasting, scoring and suggestion models trained on the portfolio's historical data.

Each model is trained on an earlier period, saved to a directory for reuse, and evaluated on a
later holdout period.
"""
