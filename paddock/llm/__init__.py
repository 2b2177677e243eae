"""Preparation of text corpora for training language models, as jobs over DataFrames of documents."""
