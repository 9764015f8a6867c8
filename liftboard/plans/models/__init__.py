"""Staging tables and marts, rebuilt in full or refreshed incrementally."""
