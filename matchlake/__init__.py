"""A medallion (bronze/silver/gold) data lake for ranked match data, built with Spark DataFrames."""

__version__ = "0.1.0"
