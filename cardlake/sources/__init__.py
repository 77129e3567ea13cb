"""Sources and sinks: landing feeds, raw file scans, Parquet sinks and the catalog."""
