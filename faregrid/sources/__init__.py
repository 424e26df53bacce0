"""Where rows come from and go to: stored tables, CSV feeds (as files or as landed text lines),
month-partitioned Parquet and the removed-rows audit table."""
