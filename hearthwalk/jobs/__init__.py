"""Batch jobs: entry points that take input tables, settings and an output directory."""
