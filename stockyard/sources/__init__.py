"""Data sources and sinks: input tables, message topics, output tables and exports."""
