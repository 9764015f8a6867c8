"""Experiment design and planning."""
