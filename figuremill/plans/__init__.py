"""Batch jobs that take a warehouse from one consistent state to the next."""
