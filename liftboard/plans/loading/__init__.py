"""Ingestion of events and assignments into the warehouse."""
