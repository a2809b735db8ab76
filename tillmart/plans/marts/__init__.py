"""Dashboard data marts and the chart datasets derived from them."""
