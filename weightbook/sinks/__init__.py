"""Data sinks: partitioned directories and the catalog tables defined over them."""
