"""Streaming jobs over an arriving keyed feed."""
