"""Composed jobs: each layer of the lakehouse derived from the raw tables."""
