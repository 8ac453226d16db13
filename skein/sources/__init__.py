"""Readers and writers: text lines, vectors, CSV, adjacency lists, JSON staging and tables."""
