"""Tillroll: cleaning, profiling, feature encoding and analysis of shop order lines on Apache Spark."""

__version__ = "0.1.0"
