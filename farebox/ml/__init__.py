"""Spark ML: ridership regression, what-if scoring and text sentiment classification."""
