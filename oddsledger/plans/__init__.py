"""End-to-end jobs and reports. Each takes a SparkSession and an input location."""
