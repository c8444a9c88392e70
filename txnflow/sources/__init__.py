"""Readers of the pipeline's inputs and stored tables."""
