"""tallyhouse: PySpark jobs that turn retail extracts into a checked sales warehouse and report on it."""

__version__ = "0.1.0"
