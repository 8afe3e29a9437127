"""Fixtures shared by all tests."""

from fixtures import scratch_dir, sf_dir, small_dir, spark

__all__ = ["scratch_dir", "sf_dir", "small_dir", "spark"]
