"""Idempotent batch jobs, each parameterized by its input and output paths."""
