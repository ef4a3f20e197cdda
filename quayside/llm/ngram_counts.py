"""Distributed word n-gram counting that joins corpus-wide counts back to the documents.

The corpus is materialized once, as blocks of compressed token IDs. For each n-gram length, every
block sends its distinct n-grams and local counts to their owners (the reducers for their key
ranges). An owner sums the counts and replies with the totals in request order, so keys are shuffled
only once. An n-gram costs one entry per block regardless of its frequency, and no machine holds all
the counts. Context statistics, such as the number of distinct followers, use the same exchange.

Requests are several times larger than the corpus, so they are shuffled in passes, each covering a
range of owners. Only the replies are persisted, compressed and co-partitioned with their blocks.

Words and n-grams are initially identified by 64-bit hashes. After counting, each owner assigns
consecutive keys from its own range to the words and frequent n-grams. Keys are delta-encoded in
transit and in storage, so these take only a byte or two and the blocks can drop their word hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from quayside.llm.arrays import hash_strings, list_column, split_words
from quayside.llm.batches import rebatch, sanitize_text
from quayside.llm.short_numbers import (
    compress,
    decompress,
    delta_decode,
    pack,
    packed_schema,
    delta_encode,
    unpack,
)
from quayside.session import defaults
from quayside.storage.scratch import truncate_lineage, store, stored_briefly

# In every block, token ID 0 marks the end of a document and also the start of the next one.
_END_TOKEN = 0

# The vocabulary is sorted by key. A token ID is the word's index after re-sorting it by rarity.
_BLOCK_SCHEMA = """
    doc_ids array<long>, training array<boolean>, lengths array<int>,
    n_tokens long, n_training long, vocabulary binary, rarities binary, tokens binary
"""
_ADDRESS_SCHEMA = "block long, owner long, topic string, depth long"
_REPLY_SCHEMA = f"{_ADDRESS_SCHEMA}, {packed_schema('numbers')}"
_REQUEST_SCHEMA = f"{_REPLY_SCHEMA}, {packed_schema('keys')}"
# A block's merged replies for one topic and pass. ``owner`` is the lowest owner that replied.
_MERGED_REPLIES_SCHEMA = f"{_ADDRESS_SCHEMA}, small binary, large binary"
# Shuffle budget per pass: the larger of a limit that scales with the corpus token count and one
# that scales with the target number of tokens per owner.
_PASS_BYTES_PER_TOKEN = 3.5
_PASS_BYTES_PER_OWNED_TOKEN = 32
# Estimated shuffle and storage size of the reply for one key, while its request is still on disk.
_REPLY_BYTES = 2
# Number of blocks sampled for request size when choosing the pass count. Does not affect results.
_SAMPLE_BLOCKS = 4
# Reply values below this are stored as one byte. Others store this marker and go in a side array.
_OVERFLOW_MARKER = 255
# Without AQE a checkpoint preserves its partitioning, so blocks and replies are shuffled only once.
_DISABLE_AQE = {"spark.sql.adaptive.enabled": "false"}


def _argsort_by_high_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort hashes by their high bits, and a mask of where those change.

    Sorting values is much faster than an argsort, so each hash's index is packed into its low
    bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = (order[1:] ^ order[:-1]) > index_mask
    order &= index_mask
    return order.view(np.int64), is_new


def _dense_ranks(order: np.ndarray, is_new: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ranks


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the index of each input hash among them."""
    order, is_new = _argsort_by_high_bits(hashes)
    sorted_hashes = hashes.take(order)
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        full_order = np.argsort(sorted_hashes, kind="stable")
        order = order[full_order]
        sorted_hashes = sorted_hashes[full_order]
    is_new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes.compress(is_new), _dense_ranks(order, is_new)


def _inverse_indices(hashes: np.ndarray, n_distinct: int) -> np.ndarray:
    """Return the indices from ``_unique_with_inverse``, using only high bits if none collide."""
    order, is_new = _argsort_by_high_bits(hashes)
    return (
        _dense_ranks(order, is_new)
        if np.count_nonzero(is_new) == n_distinct
        else _unique_with_inverse(hashes)[1]
    )


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(docs["text"]))
    hashes = np.append(hash_strings(words.distinct), hash_strings(pa.array([""])))
    vocabulary, inverse = _unique_with_inverse(hashes)
    # Assign the smallest token IDs to frequent words, since small values compress best.
    counts = np.bincount(inverse[:-1], np.bincount(words.indices), len(vocabulary))
    rarities = (255 - 4 * np.log2(counts + 1)).astype(np.uint8)
    rarities[inverse[-1]] = 0
    token_ids = np.empty(len(vocabulary), np.int32)
    token_ids[np.argsort(rarities, kind="stable")] = np.arange(len(vocabulary))
    tokens = np.insert(
        token_ids.take(inverse).take(words.indices), words.offsets[1:], _END_TOKEN
    )
    lengths = np.diff(words.offsets) + 1
    list_offsets = np.array([0, len(docs)])
    return pa.record_batch(
        {
            "doc_ids": list_column(docs["doc_id"], list_offsets),
            "training": list_column(docs["training"], list_offsets),
            "lengths": list_column(lengths.astype(np.int32), list_offsets),
            "n_tokens": [len(tokens)],
            "n_training": [
                lengths[docs["training"].to_numpy(zero_copy_only=False)].sum()
            ],
            "vocabulary": [compress(np.diff(vocabulary, prepend=np.uint64(0)))],
            "rarities": [compress(rarities)],
            "tokens": [compress(tokens)],
        }
    )


def _splitmix64_finalize(keys: np.ndarray) -> np.ndarray:
    """Hash keys with the SplitMix64 finalizer, which mixes even consecutive keys well."""
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


class OwnerRange(NamedTuple):
    """Owners ``[start, stop)`` out of ``n_owners``, each responsible for one key range."""

    start: int
    stop: int
    n_owners: int

    def owners(self, keys: np.ndarray) -> np.ndarray:
        """Return the owner of each key, including keys outside this range."""
        return ((keys >> 32) * self.n_owners >> 32).view(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys in this range."""
        lower, upper = (
            -(-(n << 32) // self.n_owners) << 32 for n in (self.start, self.stop)
        )
        return (keys >= lower) & (keys <= upper - 1)

    def among(self, keys: np.ndarray) -> slice:
        """Return the slice of the sorted ``keys`` that falls in this range."""
        return slice(
            *np.searchsorted(self.owners(keys), [self.start, self.stop]).tolist()
        )


class Ngrams(NamedTuple):
    """The n-gram occurrences of one length in a block.

    The tokens at positions ``places`` follow ``context_keys[contexts]`` and form the n-grams
    identified by ``indices``. ``totals`` is the corpus-wide number of training tokens that follow
    each context key.
    """

    places: np.ndarray
    context_keys: np.ndarray
    totals: np.ndarray
    contexts: np.ndarray
    indices: np.ndarray


class TokenBlock:
    """The documents of one stored block as a flat token array, with the replies received so far."""

    def __init__(
        self,
        row: pa.RecordBatch | pa.Table,
        replies: pa.Table | None,
        n_training: int,
        least: int,
    ) -> None:
        fields = {name: row[name][0] for name in row.schema.names}
        self.number = fields["block"].as_py()
        self.doc_ids = fields["doc_ids"].values
        self.training = fields["training"].values.to_numpy(zero_copy_only=False)
        self.lengths = fields["lengths"].values.to_numpy()
        self._vocabulary = fields.get("vocabulary")
        tokens = decompress(fields["tokens"])
        self._words = np.argsort(decompress(fields["rarities"]), kind="stable").take(
            tokens
        )
        self._ends = tokens == _END_TOKEN
        self._replies = replies
        self._n_training = n_training
        self._least = least
        self._grams: dict[int, Ngrams] = {}
        self._counts: dict[int, np.ndarray] = {}
        self._unpacked: dict[tuple[str, int], np.ndarray] = {}

    @cached_property
    def trains(self) -> np.ndarray:
        """Return a boolean mask of the tokens that belong to training documents."""
        return np.repeat(self.training, self.lengths)

    @cached_property
    def _hashes(self) -> np.ndarray:
        # Hash words one more time than contexts so that bigram hashes depend on word order.
        return _splitmix64_finalize(_splitmix64_finalize(self._keys(0))).take(
            self._words
        )

    def _answers(self, topic: str, depth: int) -> Iterator[np.ndarray]:
        """Yield the decoded reply values of each pass, in key order."""
        replies = self._replies
        is_match = pc.and_(
            pc.equal(replies["topic"], topic), pc.equal(replies["depth"], depth)
        )
        matched = replies.filter(is_match).sort_by("owner")
        for inline, overflow in zip(
            map(decompress, matched["small"]), map(decompress, matched["large"])
        ):
            values = inline.astype(np.uint64)
            values[np.flatnonzero(inline == _OVERFLOW_MARKER)] = overflow
            yield values

    def _keys(self, depth: int) -> np.ndarray:
        """Return the owner-assigned keys of all words (depth 0) or of frequent longer n-grams."""
        keys_by_pass = map(np.cumsum, self._answers("keys", depth))
        return np.concatenate([np.empty(0, np.uint64), *keys_by_pass])

    def reply(self, topic: str, depth: int) -> np.ndarray:
        """Return the results of an earlier query, in key order."""
        if (topic, depth) not in self._unpacked:
            parts = [np.empty(0, np.uint64), *self._answers(topic, depth)]
            self._unpacked[topic, depth] = np.concatenate(parts).view(np.int64)
        return self._unpacked[topic, depth]

    def own_counts(
        self, depth: int, owner_range: OwnerRange
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-gram hashes in ``owner_range`` and their local training counts."""
        if not depth:
            hashes = np.cumsum(decompress(self._vocabulary), dtype=np.uint64)
            counts = np.bincount(
                self._words.compress(self.trains), minlength=len(hashes)
            )
            in_range = owner_range.among(hashes)
            return hashes[in_range], counts[in_range]
        positions, *_, hashes = self._continued(depth)
        in_range = np.flatnonzero(owner_range.holds(hashes))
        hashes, indices = _unique_with_inverse(hashes.take(in_range))
        training_indices = indices.compress(self.trains.take(positions.take(in_range)))
        return hashes, np.bincount(training_indices, minlength=len(hashes))

    def counts(self, depth: int) -> np.ndarray:
        """Return the count of each of the block's n-grams across all training documents."""
        if depth not in self._counts:
            self._counts[depth] = self.reply("counts", depth) >> 1
        return self._counts[depth]

    def reported(self, depth: int, contexts: slice) -> np.ndarray:
        """Return one token index into ``grams`` for each n-gram that this block represents.

        Only n-grams whose context is in the ``contexts`` slice are included. Each training n-gram
        has exactly one representative block in the corpus.
        """
        ngrams = self.grams(depth)
        is_representative = self.reply("counts", depth) & 1 == 1
        in_range = (ngrams.contexts >= contexts.start) & (
            ngrams.contexts < contexts.stop
        )
        token_indices = np.flatnonzero(
            in_range & is_representative.take(ngrams.indices)
        )
        indices = ngrams.indices.take(token_indices)
        token_by_ngram = np.empty(len(is_representative), np.int32)
        token_by_ngram.put(indices, token_indices)
        return token_indices.compress(token_by_ngram.take(indices) == token_indices)

    def locate(self, depth: int, positions: np.ndarray) -> np.ndarray:
        """Map token positions in the block to token indices in ``grams``."""
        ngram_positions = self.grams(depth).places
        index_by_position = np.zeros(len(self._words), np.int32)
        index_by_position[ngram_positions] = np.arange(
            len(ngram_positions), dtype=np.int32
        )
        return index_by_position.take(positions).astype(np.intp)

    def followers(self, depth: int) -> np.ndarray:
        """Return the number of distinct tokens following each context in all training documents."""
        return self.reply("followers", depth)

    def grams(self, depth: int) -> Ngrams:
        """Return the tokens that follow a frequent context of ``depth`` words (all tokens at 0).

        A context may start with the boundary token before its document, but never crosses it.
        Requires the counts for this depth.
        """
        if depth not in self._grams:
            self._grams[depth] = self._longer(depth) if depth else self._single()
        return self._grams[depth]

    def _single(self) -> Ngrams:
        n_tokens = len(self._words)
        empty_context = (
            np.zeros(1, np.uint64),
            np.array([self._n_training]),
            np.zeros(n_tokens, np.int32),
        )
        return Ngrams(np.arange(n_tokens), *empty_context, self._words)

    def _longer(self, depth: int) -> Ngrams:
        *fields, hashes = self._continued(depth)
        return Ngrams(
            *fields, _inverse_indices(hashes, len(self.reply("counts", depth)))
        )

    def _continued(self, depth: int) -> tuple[np.ndarray, ...]:
        """Return the ``Ngrams`` fields for ``depth``, with n-gram hashes instead of indices."""
        prefixes = self.grams(depth - 1)
        counts = self.counts(depth - 1)
        frequent = np.flatnonzero(counts >= self._least)
        context_ids = np.full(len(counts), -1, np.int32)
        context_ids[frequent] = np.arange(len(frequent), dtype=np.int32)
        contexts = context_ids.take(prefixes.indices)
        keys = self._keys(depth - 1)
        if depth == 1:
            keys = keys.take(frequent)
        else:
            contexts[self._ends.take(prefixes.places)] = -1
        extendable = np.flatnonzero(contexts >= 0)
        positions = prefixes.places.take(extendable) + 1
        contexts = contexts.take(extendable)
        positions[positions == len(self._words)] = 0
        hashes = _splitmix64_finalize(keys).take(contexts) + self._hashes.take(
            positions
        )
        return positions, keys, counts.take(frequent), contexts, hashes


class AggregationQuery(NamedTuple):
    """An aggregation each block requests from the owners of its n-grams ("counts") or contexts.

    ``ask`` is the map step: it returns a block's sorted keys in one owner range, with one 64-bit
    value or a row of them per key. ``answer`` is the reduce step: it takes the rows an owner
    receives, as integers, and the index of each row's key, and returns one integer per row.
    """

    topic: str
    depth: int
    ask: Callable[[TokenBlock, OwnerRange], tuple[np.ndarray, np.ndarray]]
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _sum_by_key(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.bincount(indices, rows[:, 0]).astype(np.int64).take(indices)


def ngram_count_query(depth: int) -> AggregationQuery:
    """Build the query for ``TokenBlock.counts``. Requires the counts for the previous depth.

    The lowest bit of each result flags one representative block per training n-gram.
    """

    def get_local_counts(
        block: TokenBlock, owner_range: OwnerRange
    ) -> tuple[np.ndarray, np.ndarray]:
        return block.own_counts(depth, owner_range)

    def aggregate_counts(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
        counts = _sum_by_key(rows, indices)
        selected_rows = np.empty(indices.max() + 1, np.int64)
        selected_rows[indices] = np.arange(len(indices))
        is_representative = np.zeros(len(indices), bool)
        is_representative[selected_rows] = True
        return counts << 1 | is_representative & (counts > 0)

    return AggregationQuery("counts", depth, get_local_counts, aggregate_counts)


def follower_count_query(depth: int) -> AggregationQuery:
    """Build the query for ``TokenBlock.followers``. Requires the counts for the same depth."""

    def count_followers(
        block: TokenBlock, owner_range: OwnerRange
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams = block.grams(depth)
        in_range = owner_range.among(ngrams.context_keys)
        contexts = ngrams.contexts.take(block.reported(depth, in_range))
        return (
            ngrams.context_keys[in_range],
            np.bincount(contexts, minlength=in_range.stop)[in_range],
        )

    return AggregationQuery("followers", depth, count_followers, _sum_by_key)


def _build_requests(
    block: TokenBlock, query: AggregationQuery, owner_range: OwnerRange
) -> pa.Table:
    """Partition a block's keys in ``owner_range`` into one request per owner."""
    keys, rows = query.ask(block, owner_range)
    key_owners = owner_range.owners(keys)
    starts = np.flatnonzero(np.diff(key_owners, prepend=-1) > 0)
    owners = key_owners[starts]
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": np.full(len(owners), block.number),
            "owner": owners,
            "topic": pa.repeat(query.topic, len(owners)),
            "depth": np.full(len(owners), query.depth),
            **pack("numbers", rows.ravel(), offsets * math.prod(rows.shape[1:])),
            **pack("keys", delta_encode(keys, offsets), offsets),
        }
    )


def _replies(requests: pa.Table, query: AggregationQuery, least: int) -> pa.Table:
    # Sort so that floating-point sums are deterministic across runs.
    requests = requests.sort_by("block")
    deltas, offsets = unpack("keys", requests)
    request_keys = delta_decode(deltas, offsets)
    rows = unpack("numbers", requests)[0].view(np.int64).reshape(len(request_keys), -1)
    address = {name: requests[name] for name in ("block", "owner", "topic", "depth")}
    if query.topic != "counts":
        results = query.answer(rows, (request_keys - request_keys.min()).view(np.int64))
        return pa.table(address | pack("numbers", results, offsets))
    indices = _unique_with_inverse(request_keys)[1].astype(np.intp)
    results = query.answer(rows, indices)
    count_replies = pa.table(address | pack("numbers", results, offsets))
    keyed_rows = np.flatnonzero(results >> 1 >= (least if query.depth else 0))
    keys = _assign_consecutive_keys(indices.take(keyed_rows), request_keys.min())
    return pa.concat_tables(
        [
            count_replies,
            _build_key_replies(address, keys, keyed_rows.searchsorted(offsets)),
        ]
    )


def _assign_consecutive_keys(indices: np.ndarray, start_key: np.uint64) -> np.ndarray:
    """Assign consecutive keys to the distinct indices, in ascending order.

    Keys that start at an owner's smallest hash cannot exceed its largest, so they stay in range.
    """
    is_used = np.zeros(indices.max(initial=0) + 1, bool)
    is_used[indices] = True
    return np.cumsum(is_used, dtype=np.uint32).take(indices) - 1 + start_key


def _build_key_replies(
    address: dict[str, pa.ChunkedArray], keys: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    has_keys = np.diff(offsets) > 0
    offsets = np.unique(offsets)
    address = {name: column.filter(has_keys) for name, column in address.items()}
    topic = {"topic": pa.repeat("keys", len(offsets) - 1)}
    return pa.table(
        address | topic | pack("numbers", delta_encode(keys, offsets), offsets)
    )


def _merge_replies(replies: pa.Table) -> pa.Table:
    replies = replies.sort_by("owner")
    values, offsets = unpack("numbers", replies)
    if replies["topic"][0].as_py() == "keys":
        values = np.diff(delta_decode(values, offsets), prepend=np.uint64(0))
    address = {name: replies[name][:1] for name in ("block", "owner", "topic", "depth")}
    inline = np.minimum(values, _OVERFLOW_MARKER)
    overflow = values.compress(values >= _OVERFLOW_MARKER)
    return pa.table(
        address | {"small": [compress(inline)], "large": [compress(overflow)]}
    )


class CountedCorpus:
    """A corpus whose n-grams are counted over its ``training`` rows, one length at a time.

    ``least`` is the minimum count for an n-gram to become a context for the next length.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: Column,
        least: int,
        block_bytes: int,
        tokens_per_owner: int,
    ) -> None:
        spark = docs.sparkSession
        encoded = (
            docs.select(
                col("doc_id").cast("long"),
                coalesce(training, lit(False)).alias("training"),
                sanitize_text("text").alias("text"),
            )
            .mapInArrow(
                lambda batches: map(_encode_block, rebatch(batches, block_bytes)),
                _BLOCK_SCHEMA,
            )
            .withColumn("block", monotonically_increasing_id())
        )
        metrics = {name: F.sum(name) for name in ("n_tokens", "n_training")}
        self._encoded = store(encoded, **metrics)
        self._blocks = self._encoded.rows
        self._n_tokens: int = self._encoded.figures["n_tokens"] or 0
        self._n_training: int = self._encoded.figures["n_training"] or 0
        min_owners = math.ceil(self._n_tokens / tokens_per_owner)
        self._n_owners = max(
            min_owners, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._replies: list[DataFrame] = []
        self._least = least
        self._tokens_per_owner = tokens_per_owner

    def exchange(self, queries: Sequence[AggregationQuery]) -> int:
        """Run the queries, persist their replies and return the maximum depth that got a reply.

        The queries must have distinct topics. The first exchange must count the unigrams.
        """
        n_passes = self._count_passes(queries)
        boundaries = [self._n_owners * n // n_passes for n in range(n_passes + 1)]
        owner_ranges = [
            OwnerRange(*bounds, self._n_owners) for bounds in pairwise(boundaries)
        ]
        replies, depths = zip(
            *(self._ask_owners(queries, owner_range) for owner_range in owner_ranges)
        )
        if not self._replies:
            self._drop_word_hashes()
        self._replies += replies
        return max(depths)

    def _drop_word_hashes(self) -> None:
        """Drop word hashes to free disk space, then co-partition the blocks with their replies."""
        with stored_briefly(self._blocks.drop("vocabulary")) as blocks:
            self._encoded.folder.remove()
            self._blocks = self._kept_by_block(blocks.rows)

    def _count_passes(self, queries: Sequence[AggregationQuery]) -> int:
        """Estimate the passes needed to keep the shuffle size proportional to the corpus size."""
        if self._n_tokens <= self._tokens_per_owner:
            return 1
        all_owners = OwnerRange(0, self._n_owners, self._n_owners)

        def estimate_size(block: TokenBlock) -> pa.Table:
            requests = pa.concat_tables(
                _build_requests(block, query, all_owners) for query in queries
            )
            n_bytes = requests.nbytes + _REPLY_BYTES * len(unpack("keys", requests)[0])
            return pa.table({"n_bytes": [n_bytes], "n_tokens": [len(block.trains)]})

        sizes = self.map_blocks(estimate_size, "n_bytes long, n_tokens long").take(
            _SAMPLE_BLOCKS
        )
        n_bytes, n_tokens = map(sum, zip(*sizes))
        budget_bytes = max(
            _PASS_BYTES_PER_TOKEN * self._n_tokens,
            _PASS_BYTES_PER_OWNED_TOKEN * self._tokens_per_owner,
        )
        n_passes = math.ceil(n_bytes / n_tokens * self._n_tokens / budget_bytes)
        return min(max(n_passes, 1), self._n_owners)

    def _ask_owners(
        self, queries: Sequence[AggregationQuery], owner_range: OwnerRange
    ) -> tuple[DataFrame, int]:
        query_by_topic = {query.topic: query for query in queries}
        min_count = self._least

        def build_block_requests(block: TokenBlock) -> pa.Table:
            return pa.concat_tables(
                _build_requests(block, query, owner_range) for query in queries
            )

        def build_replies(requests: pa.Table) -> pa.Table:
            return _replies(
                requests, query_by_topic[requests["topic"][0].as_py()], min_count
            )

        requests = self.map_blocks(build_block_requests, _REQUEST_SCHEMA).groupBy(
            "owner", "topic"
        )
        replies = requests.applyInArrow(build_replies, _REPLY_SCHEMA).groupBy(
            "block", "topic"
        )
        merged_replies = replies.applyInArrow(_merge_replies, _MERGED_REPLIES_SCHEMA)
        with stored_briefly(merged_replies, depth=F.max("depth")) as materialized:
            return (
                self._kept_by_block(materialized.rows),
                materialized.figures["depth"] or 0,
            )

    def _kept_by_block(self, rows: DataFrame) -> DataFrame:
        with defaults(rows.sparkSession, _DISABLE_AQE):
            partitioned = rows.repartition(
                self._n_owners, "block"
            ).sortWithinPartitions("block")
            return truncate_lineage(partitioned)

    def map_blocks(
        self, func: Callable[[TokenBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block, with the replies to all previous queries attached."""
        block_args = self._n_training, self._least

        def apply_without_replies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from func(
                        TokenBlock(batch.slice(i, 1), None, *block_args)
                    ).to_batches()

        def apply_with_replies(row: pa.Table, replies: pa.Table) -> pa.Table:
            return func(TokenBlock(row, replies, *block_args))

        if not self._replies:
            return self._blocks.mapInArrow(apply_without_replies, schema)
        replies = reduce(DataFrame.union, self._replies).groupBy("block")
        return (
            self._blocks.groupBy("block")
            .cogroup(replies)
            .applyInArrow(apply_with_replies, schema)
        )
