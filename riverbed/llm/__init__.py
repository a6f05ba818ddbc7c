"""Jobs that prepare text, vectors and web pages for training language models.

Each module holds one operator with a general interface, and the query that
applies it to the tables ``documents``, ``embeddings`` or ``pages``.  Nothing
outside this package imports it.
"""
