"""Audits of data and exported catalogs. They report keys, names and counts, never cell values."""
