"""Named end-to-end queries. Each takes a SparkSession and an archive directory."""
