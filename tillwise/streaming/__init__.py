"""Incrementally updated results that can recover from an interruption at any point."""
