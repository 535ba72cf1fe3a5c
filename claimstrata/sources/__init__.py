"""Data sources and sinks: landing files, Parquet extracts and warehouse tables."""
