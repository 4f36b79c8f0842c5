"""Enforcement, quality, registry and traffic operators as DataFrame transformations."""
