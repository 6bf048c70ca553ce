"""The six monthly analyses and their drill-down reports.

Each function takes source tables by name and returns a lazy, unordered DataFrame with monetary
values as exact decimals. Input rows are not deduplicated unless a function documents otherwise.
"""
