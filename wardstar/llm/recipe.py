"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.packing import pack_documents
from wardstar.llm.toxicity import ToxicityModel, train_toxicity_model
from wardstar.llm.url_filter import UrlRule
from wardstar.sources.inputs import read_input

# Tokenizer file names, relative to TOKENIZER_DIR.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
END_ID = 1

TOXICITY_CUTOFF = 0.7

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# Assigned round-robin to the sources in code-point order.
SOURCE_WEIGHTS = (1, 2, 3)

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def is_holdout() -> Column:
    """Return a predicate for the third of ids held out for evaluation; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_input(documents.sparkSession, data_dir, "labels").where(~is_holdout())
    return train_toxicity_model(documents, labels, TOXICITY_CUTOFF)


def pack_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences; return pieces with token ids and their checksum."""
    pieces = pack_documents(documents, PACKING_TOKENIZER, END_ID, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
