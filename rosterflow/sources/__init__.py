"""Data sources and sinks: input tables, the HTTP API, topics and keyed tables."""
