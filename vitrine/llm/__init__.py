"""Preparing text corpora for language-model training, at corpus scale.

Every operator takes DataFrames and names the columns it reads, so extra columns of
the input never clash with its results.  ``words`` holds the shared array routines.
"""
