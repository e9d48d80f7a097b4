"""DataFrame-to-DataFrame building blocks: clean-up, statistics, reshaping, integrity, tables, metrics, searches."""
