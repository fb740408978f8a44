"""Lazy DataFrame operators for text, weather observations and ordered series."""
