"""Build, merge, repair, validate and report on a motor-racing results warehouse with Spark."""

__version__ = "0.1.0"
