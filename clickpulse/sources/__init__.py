"""Declared schemas, readers of the lake and shop tables, and writers."""
