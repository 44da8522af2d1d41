"""Data sources and sinks: topics, input tables, the data lake and CSV extracts."""
