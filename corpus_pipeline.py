"""From raw documents to packed training sequences.

Five stages, each a function of (spark, documents, folder of the tables):
documents of poor quality go, repeated lines are cut, one document of each
group of near copies stays, documents with benchmark items go, and the rest is
packed into sequences. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from finrec.llm import benchmarks, fuzzy_lines, grading, near_copies, packing
from finrec.sources.storage import shared_root

STAGES = [
    ("quality", grading.keep_good_documents),
    ("lines", fuzzy_lines.without_repeated_lines),
    ("near copies", near_copies.keep_one_per_group),
    ("benchmarks", benchmarks.drop_benchmark_documents),
    ("packing", packing.packed_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``.

    Each stage is written to the shared folder and read again, so a lost
    executor never repeats more than one stage.
    """
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
