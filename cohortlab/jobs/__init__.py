"""Batch jobs that read from input paths and write to an output folder."""
