"""Idempotent batch jobs. Each reads stored input and writes to an output directory; reruns do not duplicate data."""
