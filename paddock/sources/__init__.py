"""Readers for raw deliveries and stored tables."""
