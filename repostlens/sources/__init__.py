"""Readers and writers: tables, id lists, edge files and topic records."""
