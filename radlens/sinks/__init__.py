"""Table sinks: the append-only run log, published summaries and partitioned archives."""
