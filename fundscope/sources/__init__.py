"""Readers and writers: export tables, landed files, CSV/JSON sinks, catalog tables and collected rows."""
