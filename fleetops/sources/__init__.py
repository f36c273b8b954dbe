"""Declared schemas, table readers, error-log parsing and sinks."""
