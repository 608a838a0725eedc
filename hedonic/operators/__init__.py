"""Reusable, lazy DataFrame transformations."""
