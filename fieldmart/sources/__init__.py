"""Readers and writers for source tables, text files, databases, the data lake and the warehouse."""
