"""Skew-tolerant DataFrame operators that Spark lacks. No single key has to fit in one task."""
