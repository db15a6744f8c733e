"""Readers: tables, genre list files, name lists, CSV parts, recorded service replies."""
