"""Readers and writers for input tables, landed files, scratch space and the published warehouse."""
