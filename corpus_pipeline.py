"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, stored as Parquet:

    python -c "import corpus_pipeline as p; p.main()" <tables_dir> <output>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from salespulse.llm.exact_duplicates import drop_exact_duplicates, new_index
from salespulse.llm.near_duplicates import drop_near_duplicates
from salespulse.llm.packing import packed_pieces
from salespulse.llm.personal_data import mask_documents
from salespulse.llm.staging import staged
from salespulse.llm.toxicity import drop_toxic
from salespulse.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model learnt from the labels."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs, new_index(spark))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs


def main() -> None:
    tables_dir, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), tables_dir).write.parquet(output)
