"""Data profiling and quality audits of the raw lines before cleaning."""
