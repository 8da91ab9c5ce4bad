"""Turn raw documents into packed training sequences: quality filtering, language ID, deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. No stage needs another table from ``sf_dir``, and empty input gives empty output.
Duplicate rows are either all kept or all dropped, except by the near-duplicate stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm import languages, quality, queries, similarity
from pixelfold.runtime import materialise


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and update ``n_chars``. Drop null, short, repetitive and boilerplate-heavy texts."""
    return quality.filter_by_quality(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language ID on rows with a ``lang``. Drop texts that are null, have no letters or no dominant language."""
    return languages.filter_by_language(docs, languages.train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest doc_id in each cluster of exact and near duplicates. Null texts form one cluster."""
    return similarity.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence segment. A null or empty text yields only the EOS token."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_rules", remove_low_quality),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising intermediate results to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
