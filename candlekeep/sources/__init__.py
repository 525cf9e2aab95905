"""Readers and writers: landed tables, the staged store, and the vendor fetch."""
