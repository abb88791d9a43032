"""Data sources and sinks: input tables, landing folders, stored tables and exports."""
