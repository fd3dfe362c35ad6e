"""Operators for preparing language-model training text on Spark.

Each module holds one operator over DataFrames of documents, vectors or chat
turns; ``reports`` applies them to the tables of a data folder.
"""
