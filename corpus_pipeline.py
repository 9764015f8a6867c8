"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the source table directory, and processes the full output
of the previous stage. All stages except the last preserve the input schema. The first stage filters out null, empty
and short texts and the second removes duplicate rows. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from liftboard.llm import exact, jobs, packing, pii, quality, simhash
from liftboard.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by a classifier trained on the source's labelled documents."""
    return quality.filter_by_quality(docs, jobs.train_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id."""
    return exact.build_index(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. Text lengths are preserved, so ``n_chars`` remains valid."""
    return pii.pseudonymise(docs, jobs.get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, assigned sequence and position in that sequence."""
    return packing.pack_pieces(jobs.token_pieces(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
