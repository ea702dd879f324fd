"""Operators that prepare text for language-model training: extraction, filtering, de-duplication, packing.

Each module holds one operator as a function of DataFrames. :mod:`clinrisk.llm.queries`
applies them to the tables ``documents``, ``pages``, ``embeddings``, ``labels`` and
``benchmark`` of a folder. Nothing outside this package imports it.
"""
