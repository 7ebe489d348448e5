"""Operators that prepare text corpora for training language models.

Each operator is a module of DataFrame transformations; ``jobs`` applies them to stored tables.
Spark handles partitioning, shuffles and joins. The helpers in ``kernels`` process individual texts
or bounded tiles with numpy on Arrow batches. The rest of the library does not import this
package.
"""
