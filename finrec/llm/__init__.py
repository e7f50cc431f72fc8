"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and whatever else it carries): selection by quality, removal of repeated
lines, passages and near copies, protection of benchmarks and of personal
data, licence detection, tokenisation and packing.
"""
