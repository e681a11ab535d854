"""Statistical models of students and blocks, fitted on Spark."""
