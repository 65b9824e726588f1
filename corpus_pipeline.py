"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

Each stage takes (spark, docs, folder) and returns a table; its result is stored and read
again as the next stage's input, so a restart or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm import byte_bpe, mixing, near_duplicates, personal_data, quality_rules
from marketloom.llm.store import documents, stored

STAGES = [
    ("quality_rules", quality_rules.keep_good),
    ("near_duplicates", near_duplicates.drop_duplicates),
    ("personal_data", personal_data.redact),
    ("mixing", mixing.in_mixed_order),
    ("byte_bpe", byte_bpe.token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that pass all stages; sorted by ``position`` they are in training order."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
