"""Convert raw documents to token files: quality rules, near-duplicate removal, decontamination, mixing and encoding.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder. All but the last return rows of `docs`
with all their columns. See the operators' docstrings for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.llm.decontamination import drop_contaminated, find_leaks
from barlake.llm.inputs import read_corpus_table
from barlake.llm.mixing import plan_mix
from barlake.llm.quality import drop_low_quality
from barlake.llm.queries import SOURCE_WEIGHTS, abusive_words_of, token_round_trip
from barlake.llm.simhash import drop_near_duplicates
from barlake.sources.scratch import new_scratch_path, pin, workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the current quality policy; null and empty texts are dropped."""
    return drop_low_quality(docs, abusive_words=abusive_words_of(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest doc_id, per SimHash cluster (three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain at least 80% of the five-word shingles of any benchmark item in `sf_dir`."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, find_leaks(docs, benchmark, shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights. Copies keep their doc_id."""
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to a new `tokens-...` folder in shared storage, and read back the result per row."""
    return token_round_trip(docs, new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written as Parquet and reread by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return pin(final_stage(spark, docs, sf_dir))
