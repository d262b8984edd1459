"""A lakehouse for trending-video charts, built from Spark DataFrame and streaming jobs."""

__version__ = "0.1.0"
