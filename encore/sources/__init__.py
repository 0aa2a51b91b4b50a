"""Readers and writers: warehouse tables, CSV, JDBC and event messages."""
