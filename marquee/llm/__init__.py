"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames (and may
write tables or files below the session's shared checkpoint folder);
``queries`` applies each to a corpus folder with production settings.
"""
