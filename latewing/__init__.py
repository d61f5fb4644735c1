"""Flight-delay analytics on Spark: loading, profiling, features and delay-rate models."""

__version__ = "0.1.0"
