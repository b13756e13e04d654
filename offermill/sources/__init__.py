"""I/O for tables, page file folders, data stores and scratch space."""
