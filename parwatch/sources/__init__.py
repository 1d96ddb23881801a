"""Readers, writers and the warehouse tables."""
