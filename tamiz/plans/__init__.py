"""Predefined queries over the standard tables. Each takes a SparkSession and the directory containing the tables."""
