"""Batch jobs that chain operators between sources and sinks."""
