"""Queries that apply the corpus operators to the corpus tables with production settings."""

import hashlib
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.llm.alignment import align_tokenizers
from deedstat.llm.decontamination import find_contamination
from deedstat.llm.frames import text_or_empty
from deedstat.llm.language_model import fit_ngram_model
from deedstat.llm.near_duplicates import find_duplicate_clusters
from deedstat.llm.packing import pack_documents
from deedstat.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    expand_tree,
    with_shard_location,
)
from deedstat.llm.threshold_search import quantise, top_k_inner_products
from deedstat.llm.token_counts import count_tokens
from deedstat.llm.tokenizing import tokenizer_file
from deedstat.llm.toxicity import fit_toxicity_model, with_labels
from deedstat.llm.training_order import write_training_shards
from deedstat.llm.vector_codes import fit_codebooks
from deedstat.operators.lookups import with_group_aggregates
from deedstat.staging import checkpoint, new_scratch_path

NUM_SHARDS = 8
VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1
TOKEN_LIMIT = 512
SEQUENCE_LENGTH = 2048


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Flag documents in the given fold, using a CRC32 of the id so any tool can reproduce it."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a bigram model trained on six of seven folds."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scores = fit_ngram_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location across eight shards, and its shard after adding a ninth.

    The ninth shard is in the last rack, but placement treats it as a new subtree of the root. It
    therefore takes rows from all eight existing shards, and no rows move between them.
    """
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty("text")).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = build_uniform_tree(NUM_SHARDS)
    expanded = with_shard_location(
        docs, expand_tree(tree, replace(tree[-1], number=NUM_SHARDS))
    )
    assigned = assign_shards(
        expanded.selectExpr(*docs.columns, "shard AS grown_shard"), tree
    )
    return assigned.select(
        *docs.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return find_duplicate_clusters(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every twentieth vector's top 20 neighbors by inner product, after quantizing to 1/64."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 64).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    return pack_corpus(read_corpus(spark, data_dir, "documents")).drop("ids")


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Write the packed corpus as shuffled binary shards and return the sequence index."""
    pieces = pack_corpus(read_corpus(spark, data_dir, "documents"))
    output_path = output_dir or new_scratch_path(spark, "training-shards")
    return write_training_shards(pieces, output_path, key, SEQUENCE_LENGTH)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds from training."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").filter(~in_fold(0, 5))
    model = fit_toxicity_model(with_labels(docs, labels))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", in_fold(0, 5), "score", predicted)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each finite vector to 1/1024 and encode it as a four-byte code.

    Also returns each vector's squared error and the total squared error for its label.
    """
    is_finite = "forall(embedding, x -> abs(x) < DOUBLE('inf'))"
    embeddings = read_corpus(spark, data_dir, "embeddings").filter(is_finite)
    vectors = embeddings.withColumn("vector", quantise(F.col("embedding"), 1024))
    codebooks = fit_codebooks(vectors, parts=4, size=256, rounds=4)
    encoded = checkpoint(
        codebooks.encode(vectors).select("vec_id", "label", "code", "error")
    )
    components = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return with_group_aggregates(
        encoded, ["label"], F.try_sum("error").alias("label_error")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, flagging those over 512 tokens."""
    docs = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE tokens with its SentencePiece tokens."""
    paths = map(tokenizer_file, (BYTE_VOCABULARY, PIECE_VOCABULARY))
    aligned = align_tokenizers(
        read_corpus(spark, data_dir, "documents"), *paths
    ).documents()
    digest = "IF(n_links = 0, '', sha2(groups, 256)) AS groups_sha256"
    return aligned.selectExpr("* EXCEPT (groups)", digest)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production vocabulary, EOS token id and sequence length."""
    return pack_documents(
        docs, tokenizer_file(VOCABULARY, tokenizer_dir), END_ID, SEQUENCE_LENGTH
    )
