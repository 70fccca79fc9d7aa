"""Readers and writers: input tables, the catalog, bronze blocks, run and commit logs."""
