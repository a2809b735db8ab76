"""Readers and writers for input tables, till exports, the clean table, dashboard files and scratch storage."""
