"""Load, enrich and analyse music listening history with Apache Spark."""

__version__ = "0.1.0"
