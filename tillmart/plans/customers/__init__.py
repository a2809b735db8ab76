"""Customer analytics: lifetime value, retention and active customer counts."""
