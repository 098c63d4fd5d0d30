"""Classifiers trained by aggregating over DataFrame partitions."""
