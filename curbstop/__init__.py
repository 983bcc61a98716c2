"""Synchronize a utility's meter map with its billing system and radio network using Spark."""

__version__ = "0.1.0"
