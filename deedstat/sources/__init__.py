"""Readers and writers for register tables, CSV deliveries and stored results."""
