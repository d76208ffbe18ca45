"""Readers and writers: named tables, CSV stages, landed payloads, warehouse."""
