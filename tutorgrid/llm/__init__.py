"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and a
``*_job`` function that applies it to whole tables with production parameters.
"""
