"""Table schemas, scans of stored tables, feed page parsing and sinks."""
