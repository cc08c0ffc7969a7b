"""Batch jobs that read an input directory and publish or update datasets in an output directory."""
