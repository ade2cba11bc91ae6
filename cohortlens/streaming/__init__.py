"""Incremental ingest of exports as they are delivered."""
