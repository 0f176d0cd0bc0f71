"""Readers and writers for catalog tables, folders, TSV and text files, and JDBC."""
