"""Structured Streaming versions of the mention graph and the sales reports."""
