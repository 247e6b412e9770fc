"""Operators that prepare text, web and embedding corpora for language-model training.

Each module holds one operator as a function over DataFrames, and a `*_job(spark, folder)`
function that applies it to the tables of a folder.
"""
