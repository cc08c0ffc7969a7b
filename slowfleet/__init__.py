"""Slow query analytics for fleets of MySQL and MariaDB servers, on Spark."""

__version__ = "0.1.0"
