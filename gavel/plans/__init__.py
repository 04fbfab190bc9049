"""Batch jobs. Each reads tables from an input directory and writes under an output directory."""
