"""Distributed training, inference and persistence for classifiers."""
