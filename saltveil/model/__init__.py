"""Definitions of table schemas, constraints, masking policies and the shop data model that uses them."""
