"""Management reports: periods, shares, targets, promotions and store operations."""
