"""End-to-end jobs. Each takes a SparkSession and data locations, and returns its stored result."""
