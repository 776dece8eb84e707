"""Data sources and storage: inputs, file deliveries, requests and named tables."""
