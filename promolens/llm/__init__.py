"""Preparation of text corpora for language-model training.

One module per operator, each a function from DataFrames to a DataFrame;
`queries` applies them to a folder of landed tables.
"""
