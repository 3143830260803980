"""Stateless Column builders: each maps input columns to a native expression."""

from swipeworks.functions import demographics, geo, time

__all__ = ["demographics", "geo", "time"]
