"""Persisted tables that are loaded incrementally instead of being rebuilt every month."""
