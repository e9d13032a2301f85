"""Text operations for preparing training data: cleaning, matching, encoding and search.

Every operator takes and returns DataFrames.  ``queries`` modules apply
them to the ``documents``, ``labels``, ``benchmark`` and ``embeddings``
tables of a folder.
"""
