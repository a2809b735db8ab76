"""Ingestion of point-of-sale CSV exports and the end-to-end dashboard refresh."""
