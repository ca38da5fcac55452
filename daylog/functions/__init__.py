"""Column-level building blocks: text normalization and extraction rules."""
