"""Reports on data quality, revenue, demand and routes."""
