"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module holds one operation on documents, pages or vectors; ``queries``
holds the ready-made jobs that read a folder of Parquet tables.
"""
