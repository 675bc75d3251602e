"""File sources and sinks: the raw title dump, CSV exchange files and Parquet tables."""
