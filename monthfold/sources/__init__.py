"""Data sources and storage: source files, scratch space and persisted tables."""
