"""Sources and sinks: data directories, tables, topics and the warehouse."""
