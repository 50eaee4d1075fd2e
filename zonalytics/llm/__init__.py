"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator (DataFrame in, DataFrame out) and the job that applies it to
a data folder. Operators read only the columns they are told about, so further columns,
whatever their names, never get in the way.
"""
