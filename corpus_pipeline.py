"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the input table directory.
Its output is written as Parquet and read back as the next stage's ``docs``. All stages except the
last return rows of ``docs`` with the schema unchanged. See the operators' docstrings for how null,
empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from wardstar.llm import recipe
from wardstar.llm.exact_dedup import drop_exact_duplicates
from wardstar.llm.mixing import apply_mix, plan_mix
from wardstar.llm.simhash import drop_near_duplicates
from wardstar.scratch import scratch_folder, scratch_scope, write_parquet
from wardstar.sources.inputs import read_input


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep empty documents.

    The labels refer to the ``documents`` table, so training always uses that table, not ``docs``.
    """
    return recipe.toxicity_model(
        read_input(spark, sf_dir, "documents"), sf_dir
    ).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, with at most three copies of each document."""
    return apply_mix(docs, plan_mix(docs, recipe.SOURCE_WEIGHTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the tokens into training sequences."""
    return recipe.pack_training_sequences(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, cleaning up scratch data after each stage."""
    docs = read_input(spark, sf_dir, "documents")
    output_dir = scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            write_parquet(stage_df, f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
