"""Readers and writers for input tables, CSV downloads and exports, warehouse tables and shared storage."""
