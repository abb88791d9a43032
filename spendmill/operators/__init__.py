"""Warehouse batch operations that take DataFrames or stored tables and return DataFrames."""
