"""Log sources and sinks: Parquet tables, JSON Lines folders and synthetic traffic."""
