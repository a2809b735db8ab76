"""Retail sales analytics on PySpark, from point-of-sale exports to dashboard data marts."""
