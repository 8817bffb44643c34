"""Spark ML models over shop features."""
