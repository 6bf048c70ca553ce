"""Data profiling and quality checks for the raw source tables.

Every ``check_*`` function returns ``area``, ``check_name``, ``status``, ``failures``, any
check-specific metrics, and a ``detail`` message. A check is skipped if its table or columns are
missing; the structure checks report those instead.
"""
