"""Experiment results and analysis."""
