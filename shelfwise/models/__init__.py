"""Spark ML pipelines: weekly-sales forest, store clustering and their diagnostics."""
