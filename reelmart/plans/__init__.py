"""Schedulable batch jobs. Each reads from a store, applies operators and writes the result."""
