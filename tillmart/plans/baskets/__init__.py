"""Market basket analysis: which products are bought together."""
