"""Readers and writers: the raw input tables, keyed JSON documents, record files and the workspace."""
