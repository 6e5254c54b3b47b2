"""Structured Streaming forms of the incremental transaction loads and their aggregates."""
