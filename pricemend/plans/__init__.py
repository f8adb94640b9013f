"""Batch jobs that compose operators into pipelines and publish their outputs."""
