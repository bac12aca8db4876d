"""Data sources and sinks: input tables, topics, flow stores and the reporting table."""
