"""Fact maintenance over a stream of loads."""

__all__ = []
