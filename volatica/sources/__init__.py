"""Sources and sinks: landed tables, log readers and writers, keyed tables."""
