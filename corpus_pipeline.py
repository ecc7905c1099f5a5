"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes a Spark session, the previous stage's output and the snapshot directory.
All stages but the last preserve the input schema and update ``n_chars`` when the text changes.
See the operators for how nulls, duplicate rows, long texts and extra columns are handled. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.bpe import encode_and_decode
from tamiz.llm.documents import WORD, unwrap_rows
from tamiz.llm.line_dedup import remove_repeated_runs
from tamiz.llm.mixing import draw_mix, plan_mix
from tamiz.llm.quality_rules import apply_quality_rules
from tamiz.llm.queries import MIX_OPTIONS, NEAR_DEDUP_OPTIONS, TOKENIZER
from tamiz.llm.simhash import drop_near_duplicates
from tamiz.llm.tokenization import tokenizer_file
from tamiz.scratch import materialize
from tamiz.sources.snapshot import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents."""
    return _unwrap_documents(apply_quality_rules(_wrap_documents(docs)).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first; drop documents that lose all their words."""
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD)
    return _unwrap_documents(
        remove_repeated_runs(_wrap_documents(docs)).filter(should_keep)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster; blank texts form one cluster."""
    return drop_near_duplicates(docs, NEAR_DEDUP_OPTIONS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled documents repeat with the same id."""
    return _unwrap_documents(draw_mix(plan_mix(_wrap_documents(docs), **MIX_OPTIONS)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and decoded text, treating null as empty."""
    encoded = encode_and_decode(
        docs, tokenizer_file(TOKENIZER), keep=["doc_id", "source"]
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns so outputs cannot overwrite them."""
    original_row = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", "source", original_row.alias("row"))


def _unwrap_documents(wrapped_docs: DataFrame) -> DataFrame:
    original_schema = wrapped_docs.schema["row"].dataType
    updates = {"text": F.col("text")}
    if "n_chars" in original_schema.names:
        updates["n_chars"] = F.length("text").cast(original_schema["n_chars"].dataType)
    return unwrap_rows(wrapped_docs, updates)
