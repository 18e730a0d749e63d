"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents.parquet` and
`benchmark.parquet`. Every stage except the last preserves its input columns, including any extra ones.
All stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries.llm.decontamination import drop_contaminated
from meteoseries.llm.near_duplicates import drop_near_duplicates
from meteoseries.llm.piece_encoding import encode_pieces
from meteoseries.llm.quality import drop_low_quality
from meteoseries.llm.queries import PIECE_MODEL, read_table
from meteoseries.llm.scratch import ScratchDirectory
from meteoseries.llm.secret_scan import bootstrap_detector, redact_secrets
from meteoseries.llm.vocabularies import vocabulary_path
from meteoseries.session import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Documents are linked when they share 80% of their five-word shingles. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an exact or approximate match of a benchmark item. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. All rows are kept, and null text stays null."""
    return redact_secrets(docs, bootstrap_detector(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, with merge dropout. Null text produces no tokens."""
    return encode_pieces(docs, vocabulary_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages, write the result to the new directory `output`, and return it.

    Each stage is checkpointed to Parquet, so losing an executor recomputes at most part of one stage.
    The intermediate tables, and by default the output, are stored under `spark.checkpoint.dir`.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    output = output or new_scratch_path(spark)
    with ScratchDirectory(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)
