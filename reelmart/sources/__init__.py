"""Data sources and sinks: input files, the store, the metadata provider and databases."""
