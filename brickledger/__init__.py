"""Monthly financial, operations and compliance reporting for a property portfolio, on Spark."""

__version__ = "0.1.0"
