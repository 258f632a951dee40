"""PySpark pipelines that prepare training data for recommenders and language models."""

__version__ = "0.1.0"
