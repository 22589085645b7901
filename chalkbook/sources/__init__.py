"""Readers and writers for input tables, CSV uploads, stored tables, exports and databases."""
