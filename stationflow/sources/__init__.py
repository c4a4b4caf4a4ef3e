"""Readers for raw deliveries and stored tables, and writers for results."""
