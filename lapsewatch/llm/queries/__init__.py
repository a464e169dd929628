"""Queries that run each corpus operator on its full table with production settings, given (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.errors import InputError
from lapsewatch.functions.numbers import finite
from lapsewatch.llm import chat, mixing, packing, personal_data, url_filter
from lapsewatch.llm.near_duplicates import near_duplicate_groups
from lapsewatch.llm.quality_classifier import fit_quality_model
from lapsewatch.llm.quality_rules import evaluate_quality
from lapsewatch.llm.tokenization import tokenize_and_chunk
from lapsewatch.llm.vector_search import top_inner_products
from lapsewatch.llm.web.extraction import fit_extractor
from lapsewatch.operators.bounded import create_local_df
from lapsewatch.sources.tables import read_table, table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7

URL_RULES = (
    {"verdict": url_filter.BLOCK, "host": "net", "path": "/"},
    {"verdict": url_filter.ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": url_filter.BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": url_filter.ALLOW, "host": "org", "path": "/fr/"},
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of at most `SEQUENCE_TOKENS`. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise InputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return tokenize_and_chunk(
        documents,
        os.path.join(resolved_dir, TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each chunk to a packed sequence. Token ids are replaced by a checksum to avoid shuffling them."""
    chunks = (
        training_pieces(documents, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(chunks, SEQUENCE_TOKENS)


def training_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights of 3:1:2 and upsampling capped at 2x per source."""
    return mixing.plan_mix(documents, (3, 1, 2), volume=1.5, max_rate=2, draws=16)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document chunk with its position in a packed 4,096-token sequence."""
    return packing_plan(table(spark, data_dir, "documents"), tokenizer_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return training_mix(table(spark, data_dir, "documents")).ledger()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with 25% of the labels held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias(
        "held_out"
    )
    model = fit_quality_model(
        documents, table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select("doc_id", held_out, "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page, falling back to a host blocklist built from the crawl if no rule matches."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = url_filter.apply_url_rules(
        pages, rules, url_filter.build_host_blocklist(pages)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by type, a SHA-256 digest of the entity spans, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_entities(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    entity_spans = F.filter("spans", lambda span: span.kind != personal_data.TERM_KIND)
    return personal_data.sanitise(
        table(spark, data_dir, "documents"), spans="spans"
    ).select(
        "doc_id",
        *(
            count_entities(entity_type.name)
            for entity_type in personal_data.ENTITY_TYPES
        ),
        F.sha2(serialize_spans(entity_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, with embeddings quantised in steps of 1/64."""
    quantised = F.transform("embedding", lambda x: F.floor(finite(x) * 64)).alias(
        "embedding"
    )
    vectors = table(spark, data_dir, "embeddings").select("vec_id", quantised)
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20, exclude_own_id=True
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = fit_extractor(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the instruction template and compute digests of the content parsed back from it."""
    return chat.compute_conversation_digests(chat.format_conversations(turns))
