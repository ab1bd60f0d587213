"""Streaming and incremental jobs that update tables without dropping late-arriving data."""
