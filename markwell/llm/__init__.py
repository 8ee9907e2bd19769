"""Operators that prepare language-model training data: quality rules, exact and near
deduplication, source mixing, sharding, packing, token files, language and toxicity
labels, and secret scans.  Each module holds one operator and the job that applies it to
the ``documents`` table.  Nothing else in the library imports this subpackage."""
