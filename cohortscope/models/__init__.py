"""Heart-disease models and patient segments, fitted with Spark MLlib on all usable records."""
