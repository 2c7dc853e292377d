"""Keeping derived tables current as sales lines arrive."""
