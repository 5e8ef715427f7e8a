"""End-to-end jobs taking (spark, data_dir); the entry points a scheduler runs."""
