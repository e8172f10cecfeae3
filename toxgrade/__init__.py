"""Toxicity grading of comment text on Spark: ingest, snapshots, features, training, scoring."""
