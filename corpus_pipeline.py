"""Clean a document corpus and encode it, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstar.llm.decontaminate import drop_leaks
from loadstar.llm.jaccard_join import keep_one_of_each
from loadstar.llm.pieces import encode_stage
from loadstar.llm.quality_rules import keep_good_documents
from loadstar.llm.repeated_spans import cut_repeats
from loadstar.llm.tables import read_table, settle

STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("repeated_spans", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("piece_encoding", encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
