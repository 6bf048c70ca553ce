"""Reporting layer: dashboard tables, watchlists, KPI cards and the narrative summary.

All outputs are built from the six analysis results rather than the source tables.
"""
