"""Idempotent batch jobs. Each reads its input, writes all its outputs, and is safe to rerun."""
