"""Generic DataFrame operations, independent of the property management domain."""
