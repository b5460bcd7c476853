"""Sources and sinks: declared schemas, feed readers and keyed table writes."""
