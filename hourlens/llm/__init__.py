"""Preparation of text corpora for language-model training.

Each module holds one operator (``DataFrame -> DataFrame``, general
parameters) and the job that applies it to the tables of a corpus folder:
secret scanning, web archives with a capture index, quality rules, near-copy
detection of documents and lines, packed token files, source mixing, URL
decisions, benchmark decontamination and token counts.

Nothing outside this package imports it.
"""
