"""Readers of raw landings and the dated snapshot store."""
