"""Customer imports, rental reports, integrity audits and backups as PySpark jobs."""

__version__ = "0.1.0"
