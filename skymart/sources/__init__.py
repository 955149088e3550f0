"""Sources and sinks: declared-schema reads, dimensions, table writers."""
