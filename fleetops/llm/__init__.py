"""Preparing text corpora for language-model training.

Each module holds one operator as a DataFrame -> DataFrame function, and one
or more jobs ``job(spark, root) -> DataFrame`` that apply it to the tables
``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` under a
root folder.  Nothing outside this subpackage imports it.
"""
