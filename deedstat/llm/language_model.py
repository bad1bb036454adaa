"""N-gram language model scoring, with counts stored in a log-frequency Bloom filter.

Texts are tokenized on whitespace, with ASCII letters lowercased. Each text gets one end token,
which also serves as the context of its first word. All training n-grams are counted, without
pruning. The filter is range-partitioned by n-gram hash into shards of bounded size.

Unigrams are identified by a 63-bit hash. Within a shard, higher-order n-grams are identified by a
31-bit fingerprint (*tag*), which halves the shuffle size. Shard size is independent of corpus size,
so the tag collision rate stays below 0.2% at any scale. Like Bloom filter false positives,
collisions can only overestimate a count.

If the model's measured size is small enough, it is broadcast and scoring needs no shuffle.
Otherwise, the distinct n-grams of each block of texts are shuffled to the shards to look up their
levels (quantised counts). Both strategies probe the same bits and produce identical scores.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    sizes_to_offsets,
    compress_batch,
    decompressed,
    find_sorted,
    flat,
    to_list_array,
    run_starts,
    hash_to_range,
    split_text_batches,
)
from deedstat.llm.frames import column, numbered, share, text_or_empty, get_column_type
from deedstat.llm.log_bloom import LogBloomConfig
from deedstat.llm.words import NON_SPACE, ngram_hashes, split_words
from deedstat.operators.reshaping import union_by_name
from deedstat.sources.store import StoredTable
from deedstat.staging import Measured, measure

BROADCAST_BYTES = 192 * 2**20
# Bytes of training text per shard, per n-gram order.
SHARD_TEXT_BYTES = 6 * 2**20
SLICES_PER_COUNT = 2

_END = GOLDEN_GAMMA
_DEALT = "shard LONG, tags ARRAY<INT>, keys ARRAY<LONG>"
_ANSWERS = "tag_levels ARRAY<SHORT>, levels ARRAY<SHORT>, counts ARRAY<LONG>"
_SCORES = (
    "n_tokens LONG, n_known LONG, train_tokens LONG, base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating each n-gram order with the next lower order.

    A context seen ``c`` times has weight ``trust * c / (c + prior)``, and the remaining weight goes
    to the lower order. Unigrams use add-one smoothing.
    """

    trust: float = 0.7
    prior: float = 100.0


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. ``shards`` holds the Bloom filter and the baseline's exact unigram counts."""

    shards: Measured
    shard_count: int
    order: int
    bloom: LogBloomConfig
    train_bytes: int
    train_tokens: int
    vocabulary: int

    def score(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        smoothing: Smoothing = Smoothing(),
    ) -> DataFrame:
        """Score each document. Returns one row per input row, with the ID and:

        - ``n_tokens`` and ``n_known``: the token count, and how many were seen in training;
        - ``train_tokens``: the number of tokens in the training corpus;
        - ``base_score``: the baseline log10 probability, from exact unigram counts plus one;
        - ``score``: the log10 probability under the smoothed model, using only the Bloom filter.

        Texts are never truncated, and a null or empty text is scored as a single end token. IDs
        are passed through, so rows with null or duplicate IDs are scored normally. Other columns
        are ignored. Empty input produces an empty result.
        """
        texts = docs.select(column(id_col).alias("id"), text_or_empty(text_col))
        schema = f"id {get_column_type(texts, 'id')}, {_SCORES}"
        scorer = _Scorer(
            self.order, self.bloom, smoothing, self.train_tokens, self.vocabulary
        )
        can_broadcast = self.shards.size_bytes <= BROADCAST_BYTES
        score_fn = self._score_by_broadcast if can_broadcast else self._score_by_shuffle
        return score_fn(texts, scorer, schema).withColumnRenamed("id", id_col)

    def save(self, path: str) -> None:
        """Save the shards and model settings as a single new table version."""
        settings = {**vars(self), "bloom": asdict(self.bloom)}
        shards = settings.pop("shards").frame
        StoredTable(shards.sparkSession, path).replace(shards, **settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load the latest model saved at ``path``."""
        table = StoredTable(spark, path)
        version = table.version()
        settings = {**version.notes, "bloom": LogBloomConfig(**version.notes["bloom"])}
        return cls(measure(table.read(version.folders)), **settings)

    def _score_by_broadcast(
        self, texts: DataFrame, scorer: "_Scorer", schema: str
    ) -> DataFrame:
        store = _Store.of(
            self.shards.frame.toLocalIterator(), self.shard_count, self.bloom
        )
        broadcast_store = share(texts.sparkSession, store)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, max_bytes=SLICE_BYTES // 2):
                ngrams = _Ngrams.of(batch["text"], scorer.order)
                keys, inverse = np.unique(ngrams.keys, return_inverse=True)
                levels, counts = broadcast_store.value.look_up(keys)
                yield scorer.scores(
                    batch["id"], ngrams, levels[inverse], counts[inverse[0]]
                )

        return texts.mapInArrow(score_batches, schema)

    def _score_by_shuffle(
        self, texts: DataFrame, scorer: "_Scorer", schema: str
    ) -> DataFrame:
        """Score via shard lookups, staging and shuffling each text once in a compressed block."""
        shard_count = self.shard_count

        def compress_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, max_bytes=SLICE_BYTES):
                yield pa.record_batch(
                    {"rows": [compress_batch(batch)], "bytes": [batch.nbytes]}
                )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in zip(batch["block"], batch["rows"]):
                    keys = _sorted_unique(
                        _Ngrams.of(decompressed(rows)["text"], scorer.order).keys
                    )
                    requests = _partition_keys(shard_count, keys, ~_is_unigram(keys))
                    yield requests.append_column(
                        "block", pa.repeat(block_id, len(requests))
                    )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            rows = decompressed(block["rows"][0])
            responses = responses.sort_by("shard")
            ngrams = _Ngrams.of(rows["text"], scorer.order)
            keys, inverse = np.unique(ngrams.keys, return_inverse=True)
            is_word, (levels, counts) = _is_unigram(keys), np.zeros(
                (2, len(keys)), np.int64
            )
            levels[is_word], counts[is_word] = flat(responses["levels"]), flat(
                responses["counts"]
            )
            levels[~is_word] = flat(responses["tag_levels"])
            return pa.table(
                scorer.scores(rows["id"], ngrams, levels[inverse], counts[inverse[0]])
            )

        blocks = numbered(
            texts.mapInArrow(compress_blocks, "rows BINARY, bytes LONG"), "block"
        ).frame
        requests_df = blocks.mapInArrow(build_requests, f"{_DEALT}, block LONG")
        # When the input is larger than the training corpus, replicate shards to spread the lookups.
        text_bytes = blocks.agg(F.sum("bytes")).first()[0] or 0
        num_replicas = max(
            1, round(text_bytes / max(self.train_bytes, SHARD_TEXT_BYTES))
        )
        responses_by_block = self._answer(requests_df, num_replicas).groupBy("block")
        return (
            blocks.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(score_block, schema)
        )

    def _answer(self, requests_df: DataFrame, num_replicas: int) -> DataFrame:
        """Stream lookup requests in shard order, keeping only the active shards in task memory."""
        shard_count, bloom = self.shard_count, self.bloom

        def look_up_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            active_shards = []
            for batch in batches:
                active_shards = (
                    active_shards[-1:]
                    + batch.filter(batch["block"].is_null()).to_pylist()
                )
                requests = batch.filter(batch["block"].is_valid())
                store = _Store.of(active_shards, shard_count, bloom)
                chunk_size = 1 + len(requests) * SLICE_BYTES // (1 + requests.nbytes)
                for start in range(0, len(requests), chunk_size):
                    yield store.answer(requests.slice(start, chunk_size))

        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        shards = self.shards.frame.withColumn("copy", replica_id)
        combined_df = union_by_name(
            [shards, requests_df.withColumn("copy", F.col("block") % num_replicas)]
        )
        sorted_df = combined_df.repartition("shard", "copy").sortWithinPartitions(
            "shard", "block"
        )
        return sorted_df.mapInArrow(
            look_up_batches, f"block LONG, shard LONG, {_ANSWERS}"
        )


def fit_ngram_model(
    docs: DataFrame,
    text_col: str = "text",
    order: int = 2,
    bloom: LogBloomConfig = LogBloomConfig(),
) -> NgramModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens into a sharded Bloom filter.

    Rows are not deduplicated, and null texts are treated as empty. A model fitted on empty input
    has only the unknown token in its vocabulary and scores every text as 0.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more.")
    texts = docs.select(text_or_empty(text_col))
    train_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shard_count = max(1, math.ceil(order * train_bytes / SHARD_TEXT_BYTES))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(split_text_batches(batches), SLICES_PER_COUNT):
            ngram_batches = (_Ngrams.of(batch["text"], order) for batch in group)
            keys = np.concatenate(
                [ngrams.keys[ngrams.complete] for ngrams in ngram_batches]
            )
            keys, counts = np.unique(keys, return_counts=True)
            use_tag = (counts == 1) & ~_is_unigram(keys)
            yield _partition_keys(
                shard_count, keys, use_tag, counts=counts.astype(np.int32)
            )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            tags = flat(batch["tags"]).view(np.uint32)
            full_keys = flat(batch["keys"]).view(np.uint64)
            keys = np.concatenate([keys, tags, _to_shard_local_keys(full_keys)])
            counts = np.concatenate(
                [counts, np.ones(len(tags), np.int64), flat(batch["counts"])]
            )
            sort_idx = np.argsort(keys)
            starts = run_starts(keys[sort_idx])
            keys = keys[sort_idx[starts]]
            counts = np.add.reduceat(counts[sort_idx], starts)
        is_word = _is_unigram(keys)
        shard = {
            "shard": batch["shard"][0].as_py(),
            "filter": bloom.build(keys, counts).tobytes(),
            "words": keys[is_word].tobytes(),
            "counts": counts[is_word].tobytes(),
            "tokens": int(counts[is_word].sum()),
            "vocabulary": int(is_word.sum()),
        }
        yield pa.RecordBatch.from_pylist([shard])

    partial_counts = texts.mapInArrow(count_ngrams, f"{_DEALT}, counts ARRAY<INT>")
    schema = "shard LONG, filter BINARY, words BINARY, counts BINARY, tokens LONG, vocabulary LONG"
    shards = measure(partial_counts.groupBy("shard").applyInArrow(build_shard, schema))
    num_tokens, vocab_size = shards.frame.agg(
        F.sum("tokens"), F.sum("vocabulary")
    ).first()
    return NgramModel(
        shards, shard_count, order, bloom, train_bytes, num_tokens or 0, vocab_size or 0
    )


@dataclass(frozen=True)
class _Ngrams:
    """``keys[n - 1, t]`` hashes the n-gram ending at token ``t``; ``complete`` marks valid keys."""

    keys: np.ndarray
    complete: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, order: int) -> "_Ngrams":
        words = split_words(texts, NON_SPACE)
        token_hashes = np.insert(words.hashes, words.bounds, _END)
        keys = np.stack(
            [np.roll(ngram_hashes(token_hashes, n + 1), n)[1:] for n in range(order)]
        )
        keys[0] |= np.uint64(1)
        keys[1:] &= ~np.uint64(1)
        offsets = sizes_to_offsets(words.sizes + 1)
        positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], words.sizes + 1)
        is_complete = positions + 1 >= np.arange(order)[:, None]
        return cls(keys * is_complete, is_complete, offsets)


@dataclass(frozen=True)
class _Store:
    """In-memory lookup store for some or all of a model's shards."""

    bloom: LogBloomConfig
    content: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, shards: Iterable[Mapping], shard_count: int, bloom: LogBloomConfig
    ) -> "_Store":
        buffer, words, counts = bytearray(), {}, {}
        starts, sizes = np.zeros((2, shard_count), np.int64)
        for shard in shards:
            shard_id = shard["shard"]
            starts[shard_id], sizes[shard_id] = len(buffer), len(shard["filter"])
            words[shard_id], counts[shard_id] = shard["words"], shard["counts"]
            buffer += shard["filter"]
        words = np.frombuffer(
            b"".join([words.pop(n) for n in sorted(words)]), np.uint64
        )
        counts = np.frombuffer(
            b"".join([counts.pop(n) for n in sorted(counts)]), np.int64
        )
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return cls(bloom, np.frombuffer(buffer, np.uint8), starts, sizes, words, counts)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's Bloom filter level and, for unigrams, its exact count."""
        word_idx = np.flatnonzero(_is_unigram(keys))
        vocab_idx = find_sorted(self.words, keys[word_idx])
        known_idx = word_idx[vocab_idx >= 0]
        vocab_idx = vocab_idx[vocab_idx >= 0]
        levels = np.zeros(len(keys), np.int16)
        counts = np.zeros(len(keys), np.int64)
        levels[known_idx], counts[known_idx] = (
            self._word_levels[vocab_idx],
            self.counts[vocab_idx],
        )
        uncached = np.flatnonzero(levels == 0)
        levels[uncached] = self._probe(
            _to_shard_local_keys(keys[uncached]),
            hash_to_range(keys[uncached], len(self.starts)),
        )
        self._word_levels[vocab_idx] = levels[known_idx]
        return levels, counts

    def answer(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        """Return, for each request row, its tag levels and the ``look_up`` results for its keys."""
        shard_ids = (
            requests["shard"].take(pc.list_parent_indices(requests["tags"])).to_numpy()
        )
        tag_levels = self._probe(
            flat(requests["tags"]).view(np.uint32).astype(np.uint64), shard_ids
        )
        levels, counts = self.look_up(flat(requests["keys"]).view(np.uint64))
        tag_offsets, key_offsets = (
            sizes_to_offsets(requests[name].value_lengths())
            for name in ("tags", "keys")
        )
        return pa.record_batch(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "tag_levels": to_list_array(tag_levels, tag_offsets),
                "levels": to_list_array(levels, key_offsets),
                "counts": to_list_array(counts, key_offsets),
            }
        )

    @cached_property
    def _word_levels(self) -> np.ndarray:
        """Cache of word levels (0 if not yet probed), since frequent words take many probes."""
        return np.zeros(len(self.words), np.int16)

    def _probe(self, keys: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        return self.bloom.probe(
            keys, self.content, self.starts[shard_ids], self.sizes[shard_ids]
        )


@dataclass(frozen=True)
class _Scorer:
    """Computes document scores from a batch's n-gram levels."""

    order: int
    bloom: LogBloomConfig
    smoothing: Smoothing
    train_tokens: int
    vocabulary: int

    def scores(
        self,
        ids: pa.Array,
        ngrams: _Ngrams,
        levels: np.ndarray,
        word_counts: np.ndarray,
    ) -> pa.RecordBatch:
        total = self.train_tokens + self.vocabulary + 1
        doc_starts = ngrams.bounds[:-1]
        counts = self.bloom.expected_counts(levels)
        capped_counts = np.minimum(counts[0], self.train_tokens)
        probability = (capped_counts + 1) / total
        for raw_counts, is_complete in zip(counts[1:], ngrams.complete[1:]):
            # The batch's final end token wraps around to become the context of its first word.
            context_counts = np.roll(capped_counts, 1) * is_complete
            # An n-gram cannot outnumber its prefix or suffix; capping corrects many false positives.
            capped_counts = np.minimum(
                raw_counts, np.minimum(context_counts, capped_counts)
            )
            scale = self.smoothing.trust / (context_counts + self.smoothing.prior)
            probability = (
                scale * capped_counts + (1 - scale * context_counts) * probability
            )
        return pa.record_batch(
            {
                "id": ids,
                "n_tokens": np.diff(ngrams.bounds),
                "n_known": np.add.reduceat(word_counts > 0, doc_starts, dtype=np.int64),
                "train_tokens": np.full(len(ids), self.train_tokens),
                "base_score": np.add.reduceat(
                    np.log10((word_counts + 1) / total), doc_starts
                ),
                "score": np.add.reduceat(np.log10(probability), doc_starts),
            }
        )


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unigram keys, which have their lowest bit set."""
    return (keys & 1).astype(bool)


def _to_shard_local_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate higher-order n-gram keys to their low 32 bits, leaving unigram keys unchanged."""
    return np.where(_is_unigram(keys), keys, keys.astype(np.uint32))


def _partition_keys(
    shard_count: int, keys: np.ndarray, use_tag: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Partition sorted keys into a row per shard: tags where ``use_tag``, else keys with values."""
    shard_ids = hash_to_range(keys, shard_count)
    offsets = np.append(run_starts(shard_ids), len(keys))
    tag_offsets = sizes_to_offsets(use_tag)[offsets]
    tags = to_list_array(keys[use_tag].astype(np.int32), tag_offsets)
    full_key_columns = {
        name: to_list_array(entries[~use_tag], offsets - tag_offsets)
        for name, entries in {"keys": keys, **values}.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[offsets[:-1]], "tags": tags, **full_key_columns}
    )


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys, axis=None)
    return sorted_keys[run_starts(sorted_keys)]
