"""Typed scans of the marketplace tables, the request log and its command bodies."""
