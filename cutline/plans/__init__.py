"""Batch jobs. Each reads stored inputs, writes named tables and is safe to rerun if interrupted."""
