"""Composed jobs: the model graph of one build, named queries, refresh and backfill."""
