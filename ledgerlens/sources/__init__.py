"""Readers, writers and persistent tables for any file system that Spark supports."""
