"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or pages) and a
job ``job(spark, tables_dir)`` that applies it to the whole table with
production parameters. Rows with null columns, empty texts and repeated rows
are valid input everywhere; each operator's docstring says what they give.
"""
