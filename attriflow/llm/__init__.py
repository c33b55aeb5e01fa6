"""Operators for preparing text corpora at scale: licence recognition, near-duplicate and
repeated-passage removal, vector search, text classifiers, benchmark decontamination,
subword encoding, URL filters and web archives.

Every module offers an operator on DataFrames with its own parameters, and a job
``(spark, data_dir)`` that applies it to a whole table of a data folder.
"""
