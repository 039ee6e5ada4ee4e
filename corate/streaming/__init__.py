"""Keeping results current as new ratings arrive."""
