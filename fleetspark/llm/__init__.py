"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames with the columns it names (extra columns are ignored, or
carried along where the operator filters documents) and returns a DataFrame. A null text
counts as an empty one.
"""
