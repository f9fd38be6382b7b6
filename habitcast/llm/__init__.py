"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; :mod:`habitcast.llm.jobs` applies
them to the ``documents`` and ``embeddings`` tables. Nothing else in the library imports this
package.
"""
