"""Declared schemas, table readers and stage-table writers."""
