"""Staging, intermediate and mart models, implemented as DataFrame transformations."""
