"""Reusable relational operators built from Spark SQL expressions."""
