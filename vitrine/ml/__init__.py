"""Word vectors and the text classifier, built on Spark ML."""
