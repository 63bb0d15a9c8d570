"""Streaming intake of claim deliveries."""
