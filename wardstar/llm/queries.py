"""Corpus operators with production settings, exposed as functions of (spark, data_dir).

Each query reads full tables from the data directory and returns row-level results, with hashes in
place of document text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import recipe
from wardstar.llm.exact_dedup import find_exact_duplicates
from wardstar.llm.line_dedup import drop_repeated_lines
from wardstar.llm.mixing import plan_mix
from wardstar.llm.neighbours import find_nearest_neighbours
from wardstar.llm.simhash import find_near_duplicates
from wardstar.llm.substring_dedup import find_repeats, remove_repeats
from wardstar.llm.token_counts import with_token_counts
from wardstar.llm.url_filter import apply_url_rules
from wardstar.sources.inputs import read_input


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine of each embedding whose id is divisible by 50."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents and summarize the result per document."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    cleaned_df = drop_repeated_lines(documents, min_length=40, min_documents=5)
    text_hash = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", text_hash)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    plan_df = plan_mix(read_input(spark, data_dir, "documents"), recipe.SOURCE_WEIGHTS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most three.
    """
    documents = read_input(spark, data_dir, "documents")
    groups_df = find_near_duplicates(
        documents, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups_df.select("doc_id", fingerprint_hex, "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    verdicts_df = apply_url_rules(
        read_input(spark, data_dir, "pages"), recipe.URL_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the row count of each document's exact-duplicate group."""
    groups_df = find_exact_duplicates(read_input(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed a 512-token context."""
    counts_df = with_token_counts(
        read_input(spark, data_dir, "documents"), recipe.COUNTING_TOKENIZER
    )
    over_limit = (F.col("n_tokens") > recipe.TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 50-word spans found in an earlier document and summarize the result per document."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    cleaned_df = remove_repeats(documents, find_repeats(documents, min_words=50))
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    text_hash = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", text_hash)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the one-third holdout set."""
    documents = read_input(spark, data_dir, "documents")
    scored_df = recipe.toxicity_model(documents, data_dir).classify(documents)
    return scored_df.select(
        "doc_id", recipe.is_holdout().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return recipe.pack_training_sequences(
        read_input(spark, data_dir, "documents")
    ).drop("ids")
