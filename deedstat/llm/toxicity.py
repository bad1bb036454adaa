"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions as well as a weight per term. It can therefore score an
insult and a group's name as harmless individually but toxic in combination.

Terms are the words of the full text, with A to Z lowercased, plus their stems, which let the model
generalize across word forms. Spark counts terms over all labelled texts and selects those most
predictive of the label, plus the most frequent ones, which may matter only in interactions. Each
selected term is a feature. All other terms are hashed into buckets, which have weights and factors
like any feature. The model is fitted on a bounded sample, broadcast, and applied without a shuffle.

Training and scoring treat a text of any length as the set of all its terms, and any two terms
interact regardless of distance. Uninformative terms have zero weight, so they neither dilute a
toxic signal nor accumulate into one. Length enters only through a penalty (``toll``) on the square
root of the word count, which stays 0 unless the labels show that longer texts need more evidence.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.llm.arrays import (
    find_sorted,
    flat,
    to_list_array,
    mix64,
    run_starts,
    split_text_batches,
)
from deedstat.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from deedstat.llm.frames import (
    nest_row,
    column,
    inner_join_lookup,
    share,
    text_or_empty,
    unnest_row,
)
from deedstat.llm.words import ALPHANUMERIC, Words, split_words
from deedstat.sources.store import StoredTable
from deedstat.staging import measure, materialize_as_parquet

STEM_BYTES = (5, 7)
TERMS_PER_TASK = 5_000_000
# In a saved model, bucket keys start here so that they cannot collide with a term hash.
_FIRST_BUCKET = 2**31


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted selected term hashes and a model whose features are those terms, then the buckets."""

    terms: np.ndarray
    machine: FactorizationMachine

    @property
    def buckets(self) -> int:
        """The number of hash buckets shared by unselected terms."""
        return len(self.machine.weights) - len(self.terms)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column from 0 to 1, replacing any existing column of that name.

        The score depends only on the full, untruncated text, so duplicate texts get equal scores
        regardless of other columns. A null or empty text is scored as having no terms.
        An empty input returns an empty DataFrame.
        """
        broadcast_model = share(docs.sparkSession, self)

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            batches = split_text_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [broadcast_model.value.of_texts(b["text"]) for b in batches]
                )
            )

        return unnest_row(
            nest_row(docs, score_toxicity(text_or_empty(text_col)).alias("score")),
            "score",
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their original columns."""
        return unnest_row(
            self.score(nest_row(docs, text_or_empty(text_col))).filter(
                F.col("score") < threshold
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new table version with a row per term and bucket, plus bias and length penalty."""
        weights = {
            f"weight_{n}": values for n, values in enumerate(self.machine.weights.T)
        }
        keys = np.append(self.terms, _FIRST_BUCKET + np.arange(self.buckets))
        weights_df = spark.createDataFrame(pa.table({"term": keys, **weights}))
        metadata = {"bias": self.machine.bias, "toll": self.machine.toll}
        StoredTable(spark, path).replace(weights_df.coalesce(1), **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load the latest model saved at ``path``."""
        stored_table = StoredTable(spark, path)
        version = stored_table.version()
        table = stored_table.read(version.folders).toArrow().sort_by("term")
        keys, *weights = (values.to_numpy() for values in table.columns)
        terms = keys[keys < _FIRST_BUCKET]
        return cls(
            terms,
            FactorizationMachine(weights=np.column_stack(weights), **version.notes),
        )

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text in a batch."""
        words = split_words(texts, ALPHANUMERIC)
        feature_ids = _hashes_to_feature_ids(
            self.terms, self.buckets, _term_hashes(words)
        )
        feature_ids[~self.machine.weights.any(axis=1)[feature_ids]] = -1
        informative = np.flatnonzero((feature_ids >= 0).any(axis=0)[words.codes])
        pairs = _distinct_pairs(
            words.owners[informative], words.codes[informative], feature_ids
        )
        return self.machine.probabilities(
            SparseRows(*pairs, _compute_length_scales(words.sizes))
        )


def with_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic"
) -> DataFrame:
    """Inner join documents to their labels, using the maximum label if an id has several."""
    max_label = F.max(column(label_col)).alias("label")
    lookup_df = labels.groupBy(column(id_col).alias("id")).agg(max_label).dropna()
    labelled_df = inner_join_lookup(
        nest_row(docs, column(id_col).alias("id")), measure(lookup_df), ["id"]
    )
    return unnest_row(
        labelled_df.select("row", F.col("label").alias(label_col)), label_col
    )


def fit_toxicity_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    num_predictive_terms: int = 3072,
    num_frequent_terms: int = 1024,
    max_sample_rows: int = 50_000,
    training: TrainingConfig = TrainingConfig(),
    num_buckets: int = 2**14,
) -> ToxicityModel:
    """Fit a model on texts labelled 0 or 1, ignoring rows with a null or any other label.

    Feature selection uses all rows. The model is fitted on at most ``max_sample_rows`` rows,
    sampled by a hash of their terms and held in memory as one bit per feature. Texts are
    deduplicated by terms and label so that duplicates cannot dominate the fit. If either class is
    missing, the model predicts a constant, which is below 0.5 unless all rows are toxic.
    """
    if num_buckets < 1:
        raise ValueError("The terms that are not selected need at least one bucket.")
    label = column(label_col).try_cast("int").alias("label")
    texts_df = labelled_df.select(label, text_or_empty(text_col)).filter(
        "label IN (0, 1)"
    )
    terms_df = texts_df.mapInArrow(
        _extract_terms, "label INT, terms ARRAY<INT>, words LONG"
    )
    distinct_df = terms_df.groupBy("label", "terms").agg(F.min("words").alias("words"))
    examples_df = materialize_as_parquet(
        distinct_df.withColumn("draw", F.xxhash64("terms")), "examples"
    )
    num_rows, num_positives = examples_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    terms = _select_terms(
        examples_df, num_rows, num_positives, num_predictive_terms, num_frequent_terms
    )
    sample = _sample_training_rows(
        examples_df, num_rows, terms, num_buckets, max_sample_rows
    )
    return ToxicityModel(
        terms, fit_factorization_machine(*sample, len(terms) + num_buckets, training)
    )


def _select_terms(
    examples_df: DataFrame,
    num_rows: int,
    num_positives: int,
    num_predictive: int,
    num_frequent: int,
) -> np.ndarray:
    """Return the sorted union of the top terms by chi-squared statistic and document frequency."""
    term_counts_df = (
        examples_df.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").cast("double").alias("holders"), F.sum("label").alias("toxic")
        )
    )
    # Each task returns its own top terms, so coalesce to as few partitions as needed.
    measured = measure(term_counts_df)
    coalesced_df = measured.frame.coalesce(1 + measured.rows // TERMS_PER_TASK)
    deviation = F.col("toxic") * float(num_rows) - F.col("holders") * num_positives
    chi2_score = F.try_divide(
        deviation * deviation, F.col("holders") * (num_rows - F.col("holders"))
    )
    predictive_df = coalesced_df.orderBy(chi2_score.desc(), "term").limit(
        num_predictive
    )
    frequent_df = coalesced_df.orderBy(F.desc("holders"), "term").limit(num_frequent)
    return np.unique(predictive_df.union(frequent_df).toArrow()["term"].to_numpy())


def _compute_length_scales(word_counts: np.ndarray) -> np.ndarray:
    """Return each text's length penalty multiplier: 1 for 100 words, 10 for 10,000."""
    return np.sqrt(word_counts / 100)


def _hashes_to_feature_ids(
    terms: np.ndarray, num_buckets: int, hashes: np.ndarray
) -> np.ndarray:
    """Map each hash to its index in the selected terms, or to a bucket numbered after them."""
    indices = find_sorted(terms, hashes)
    # A model saved without buckets has features only for its selected terms.
    return (
        np.where(indices >= 0, indices, len(terms) + hashes % num_buckets)
        if num_buckets
        else indices
    )


def _sample_training_rows(
    examples_df: DataFrame,
    num_rows: int,
    terms: np.ndarray,
    num_buckets: int,
    max_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature bitmaps, length scales and labels for the rows with the smallest hashes."""
    bytes_per_row = 1 + (len(terms) + num_buckets) // 8

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_ids = _hashes_to_feature_ids(
                terms, num_buckets, flat(batch["terms"])
            )
            row_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
            bits = np.zeros((len(batch), bytes_per_row), np.uint8)
            np.bitwise_or.at(
                bits, (row_indices, feature_ids // 8), np.uint8(128 >> feature_ids % 8)
            )
            compressed = pa.array((zlib.compress(row, 1) for row in bits), pa.binary())
            yield batch.drop_columns("terms").append_column("bits", compressed)

    # Pre-filter by hash so that each task does not return a full sample of its own.
    cutoff = (1.2 * max_rows / max(num_rows, 1) - 0.5) * 2**64
    candidates_df = examples_df.filter(F.col("draw") <= cutoff)
    packed_df = candidates_df.mapInArrow(
        pack_features, "label INT, words LONG, draw LONG, bits BINARY"
    )
    sample = packed_df.orderBy("draw", "label").limit(max_rows).toArrow()
    rows = (
        np.frombuffer(zlib.decompress(row.as_py()), np.uint8) for row in sample["bits"]
    )
    bits = np.fromiter(rows, (np.uint8, (bytes_per_row,)), len(sample))
    return (
        bits,
        _compute_length_scales(sample["words"].to_numpy()),
        sample["label"].to_numpy(),
    )


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        row_indices, terms = _distinct_pairs(
            words.owners, words.codes, _term_hashes(words)
        )
        terms = to_list_array(
            terms.astype(np.int32), np.searchsorted(row_indices, range(len(batch) + 1))
        )
        yield pa.record_batch(
            {"label": batch["label"], "terms": terms, "words": words.sizes}
        )


def _term_hashes(words: Words) -> np.ndarray:
    """Return 31-bit vocabulary hashes, with one row for full words and one per stem length."""
    prefixes = pc.binary_slice(words.vocabulary, 0, 8).to_numpy(zero_copy_only=False)
    prefix_ints = prefixes.astype("S8").view("<u8")
    stem_hashes = (mix64(prefix_ints & np.uint64(256**size - 1)) for size in STEM_BYTES)
    return (np.stack([words.vocabulary_hashes, *stem_hashes]) >> 33).view(np.int64)


def _distinct_pairs(
    group_ids: np.ndarray, codes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map word codes to values and return sorted, distinct (group, value) pairs; -1 is skipped."""
    word_keys = np.sort(group_ids << 32 | codes)
    word_keys = word_keys[run_starts(word_keys)]
    word_groups = word_keys >> 32
    word_values = values[:, word_keys & 0xFFFFFFFF]
    pairs = np.sort((word_groups << 32 | word_values)[word_values >= 0])
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
