"""Readers for delivered feeds, the delivery store listing and inbox text."""
