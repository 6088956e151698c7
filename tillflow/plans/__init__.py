"""Batch jobs that read their input, apply operators and write the results to an output directory."""
