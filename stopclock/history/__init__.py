"""Merging, whitelist filtering and validation for the departure history."""
