"""Shared storage: file utilities, scratch space and tables with atomic commits."""
