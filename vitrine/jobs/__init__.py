"""Runnable jobs: read, transform, write."""
