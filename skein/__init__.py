"""skein: PySpark jobs for comment logs, vocabularies, stored matrices and forecast responses."""

__version__ = "0.1.0"
