"""Operators that prepare text corpora for training language models, each on
Spark DataFrames of documents, pages or embeddings."""
