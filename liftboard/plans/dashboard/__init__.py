"""Product health metrics for the dashboard."""
