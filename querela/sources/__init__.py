"""Sources and sinks: Parquet tables, delivered CSV files, catalog namespaces."""
