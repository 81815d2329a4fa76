"""tillroll: point-of-sale analytics on Spark.

Cleans and deduplicates raw till exports, builds a star schema with inferred
prices, margins and quantities, grades items for nutrition and answers
market-basket questions. Every job is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
