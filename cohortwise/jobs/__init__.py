"""Batch jobs that read files, then validate and publish the results."""
