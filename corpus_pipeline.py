"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory. All stages but the last preserve
the input schema. No stage truncates long texts, and empty input produces empty output. The first stage drops null
and empty texts; the next three would keep them, and the last would pack just their end-of-document token.
The second stage deduplicates repeated rows; the others process each row independently. For tie-breaking rules, see
each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.columns import unique_column_name
from filinglake.llm import jobs
from filinglake.llm.decontamination import drop_contaminated
from filinglake.llm.inputs import read_benchmark, read_documents
from filinglake.llm.jaccard import drop_near_duplicates
from filinglake.llm.language import drop_rejected_languages
from filinglake.llm.packing import pack_documents
from filinglake.llm.pii import replace_personal_data
from filinglake.llm.secret_scan import SECRET_MASK, mask_secrets_by_pattern
from filinglake.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the documents' labels, and drop texts that match no language or contain no letters."""
    return drop_rejected_languages(docs, jobs.train_excluding_held_out(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates, mask credentials, and recompute ``n_chars`` for modified texts."""
    replacements_col = unique_column_name(docs, "replaced")
    text = F.col("text")
    masked_df = replace_personal_data(
        docs, spark.conf.get(jobs.SURROGATE_SECRET_CONFIG_KEY, None), replacements_col
    )
    masked_df = masked_df.withColumn("text", mask_secrets_by_pattern(text))
    if "n_chars" in docs.columns:
        is_modified = (F.size(replacements_col) > 0) | text.contains(SECRET_MASK)
        masked_df = masked_df.withColumn(
            "n_chars", F.when(is_modified, F.length(text)).otherwise(F.col("n_chars"))
        )
    return masked_df.drop(replacements_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Return one row per piece with its token ids, checksum and sequence position."""
    pieces_df = pack_documents(docs)
    return pieces_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        jobs.token_ids_checksum(),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
