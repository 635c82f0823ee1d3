"""Readers for dumps, archives and staged chunks, and table storage."""
