"""Readers and writers for landing files and warehouse tables."""
