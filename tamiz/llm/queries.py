"""Queries that run the corpus operators on full snapshot tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.bpe import encode_and_decode
from tamiz.llm.digests import encoding_digests, payload_digests
from tamiz.llm.licenses import scan_licenses
from tamiz.llm.line_dedup import remove_repeated_runs
from tamiz.llm.mixing import plan_mix
from tamiz.llm.neighbours import PostingIndex
from tamiz.llm.quality_rules import STATISTICS, apply_quality_rules
from tamiz.llm.sharding import ShardTree, stored_bytes, with_slots
from tamiz.llm.simhash import SimHashOptions, near_duplicate_groups
from tamiz.llm.token_store import TokenStore
from tamiz.llm.tokenization import tokenizer_file
from tamiz.scratch import new_scratch_path
from tamiz.sources.snapshot import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
NEAR_DEDUP_OPTIONS = SimHashOptions(shingle_words=4, max_distance=4)
MIX_OPTIONS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}


def nearest_neighbours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, snapshot, "embeddings")
    return PostingIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def license_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's declared licences, their strictest terms and the matched sentences."""
    scanned_df = scan_licenses(_read_documents(spark, snapshot))
    return scanned_df.select("doc_id", "licenses", "license_terms", "license_sentences")


def source_mix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return words sampled per document, with source weights cycling 5, 2, 1 and a 150% budget."""
    plan = plan_mix(_read_documents(spark, snapshot), **MIX_OPTIONS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def balanced_shards(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, by language and length.

    Source is not a split dimension: duplicate texts come from many sources but belong in one shard.
    """
    docs = _read_documents(spark, snapshot)
    sharded_df = ShardTree.grow(docs, ["lang", "n_chars"], shards=8).assign(docs)
    metadata_df = sharded_df.select(
        "doc_id",
        stored_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return with_slots(metadata_df).withColumn("grown_shard", F.lit(None).cast("int"))


def token_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write all documents to a token store, read them back via its index and return digests."""
    docs = _read_documents(spark, snapshot)
    path = new_scratch_path(spark, "tokens")
    store = TokenStore.write(docs, path, tokenizer_file(TOKENIZER), END_OF_DOCUMENT)
    return payload_digests(store.fetch(store.keys(spark), packed=True))


def near_duplicates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component."""
    groups = near_duplicate_groups(_read_documents(spark, snapshot), NEAR_DEDUP_OPTIONS)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def byte_pair_encoding(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    docs = _read_documents(spark, snapshot)
    return encoding_digests(
        encode_and_decode(docs, tokenizer_file(TOKENIZER), packed=True)
    )


def quality_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal counts and quality flags."""
    return apply_quality_rules(_read_documents(spark, snapshot)).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def deduplicated_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and return each text with its removed runs."""
    deduplicated_df = remove_repeated_runs(_read_documents(spark, snapshot))
    return deduplicated_df.select("doc_id", "text", "n_removed_lines", "removed_runs")


def _read_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "documents")
