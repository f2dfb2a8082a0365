"""Batch jobs that read stored tables and write their results to an output directory."""
