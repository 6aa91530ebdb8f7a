"""Spark jobs for learning-platform data: activity logs, scorecards and explainable models."""

__version__ = "0.1.0"
