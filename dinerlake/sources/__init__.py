"""Typed readers and writers for restaurant tables, request logs and documents."""
