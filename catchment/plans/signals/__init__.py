"""Jobs for raw device signals: storage, daily metrics, data quality and spatial density."""
