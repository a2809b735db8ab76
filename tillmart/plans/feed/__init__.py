"""Apply the point-of-sale change feed (inserts, updates and voids) to stored tables."""
