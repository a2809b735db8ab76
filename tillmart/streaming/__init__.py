"""Structured Streaming jobs for the tills' transaction feed and incoming CSV exports.

Each job takes a stream and a directory for its checkpoint and tables. When restarted with the same directory,
it resumes from the checkpoint. Late records are never dropped, so there are no watermarks and state is never
evicted; it is kept small and stored on disk in RocksDB.
"""
