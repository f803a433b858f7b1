"""Smart-meter analytics on Spark: cleaning, gap filling, serving and reports."""

__version__ = "0.1.0"
