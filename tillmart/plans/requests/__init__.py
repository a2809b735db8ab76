"""Batch validation and processing of the dashboard request log."""
