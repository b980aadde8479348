"""Readers for landed data: stages of files, delimited dialects, JSON documents, game log records."""
