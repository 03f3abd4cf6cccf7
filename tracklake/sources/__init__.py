"""Table sources and sinks: typed readers, topic codecs, result-table writes."""
