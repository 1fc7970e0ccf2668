"""Score documents with a GRU language model trained on the full corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with one end token each.
The most frequent tokens (up to 130,880 by default) form the *head* vocabulary. Each has its own leaf in the network's
class tree, so its full probability is learned and conditioned on context. For rarer *tail* words, the network predicts
a spelling bucket based on prefix, suffix and length, and the word gets a share of that bucket's probability
proportional to its corpus count plus one. The vocabulary is therefore unbounded and remains a distributed table.
Each bucket reserves one count for out-of-vocabulary words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flockplan.llm.batches import (
    batched_udf,
    rebatch_by_size,
    limit_arrow_batch_bytes,
    make_struct_array,
)
from flockplan.llm.frames import materialize_to_parquet
from flockplan.llm.gru import START, GRUNetwork, NetworkShape, TokenBatch
from flockplan.llm.learning import Adam
from flockplan.llm.words import (
    hash_to_bucket,
    extend_hashes,
    counts_to_offsets,
    raw_bytes,
    run_sums,
)
from flockplan.operators.skew import BROADCAST_BYTES

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""

_TRAINING_BATCH_BYTES = 8 << 20
_UPDATES_PER_BATCH = 128
_TOKENIZE_BATCH_BYTES = 18 << 20
# A batch needs one time step per token of its longest text, so use large batches to amortize that cost.
_SCORING_BATCH_BYTES = 2 * _TOKENIZE_BATCH_BYTES
_SCORE_SCHEMA = """struct<n_tokens: bigint, head_known: bigint, head_log_counts: double, tail_log_mass: double, tail: string,
    network_score: double>"""
_TOKEN_COUNT_SCHEMA = "token string, spelling int, count bigint"
_DRAW_RANGE = 1 << 30
_WEIGHTS_PER_SLICE = 4096
_HASHED_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the network for exactly one epoch.

    A hash of each document's id and text determines its phase, its shard and its position in that shard. Each phase
    trains one replica of the network per shard, then averages the replicas' weights. Short phases run first so that
    the replicas learn a shared hidden representation before they diverge. Training is independent of input
    partitioning, row order and cluster size.

    Attributes:
        phases: Relative sizes of the phases.
        rates: Learning rates for the first and last phases.
        window: Number of tokens in the truncated backpropagation window.
        max_lanes: Maximum number of sequences processed in parallel. Small batches use fewer, giving more steps.
        shard_tokens: Approximate number of tokens per shard.
        max_shards: Maximum number of shards per phase. Past this limit, shards grow and are still read in full.
        seed: Seed for weight initialization and the document hash.
    """

    phases: Sequence[float] = (1, 2, 3, 4, 5, 5)
    rates: tuple[float, float] = (0.02, 0.004)
    window: int = 16
    max_lanes: int = 1024
    shard_tokens: int = 750_000
    max_shards: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary data sent to every task.

    Attributes:
        shape: Network dimensions.
        head: The end token, then a bounded number of the most frequent words in descending order of frequency.
        counts: Training corpus count of each head token.
        inputs: Network input id of each head token. The end token has rank 0, so it maps to ``START``.
        leaves: Class tree leaf of each head token.
        spelling_mass: Per spelling bucket, the sum of count + 1 over its tail words, plus 1 for unseen words.
    """

    shape: NetworkShape
    head: pa.Array
    counts: np.ndarray
    inputs: np.ndarray
    leaves: np.ndarray
    spelling_mass: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model; see :func:`fit_language_model`.

    Attributes:
        lexicon: The part of the vocabulary that is sent to the tasks.
        tail: ``token, count`` of all other training tokens.
        tail_bytes: Estimated in-memory size of ``tail``.
        train_tokens: Total number of tokens in the training corpus.
        distinct_tokens: Number of distinct tokens in the training corpus.
        weights: Network weights.
    """

    lexicon: Lexicon
    tail: DataFrame
    tail_bytes: int
    train_tokens: int
    distinct_tokens: int
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Count the tokens in all ``doc_id, text`` rows and train the network on the full corpus.

    Null texts are treated as empty, and rows are not deduplicated. ``doc_id`` is only used to spread duplicate texts
    across shards and may be null. Empty input yields an untrained model whose scores are still finite.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    batch_counts = docs.select("text").mapInArrow(
        partial(_count_tokens, shape), _TOKEN_COUNT_SCHEMA
    )
    counts = materialize_to_parquet(
        batch_counts.groupBy("token", "spelling").agg(F.sum("count").alias("count")),
        "token-counts",
    )

    # N tokens can have at most sqrt(2 N) distinct counts, so this histogram is small enough to collect.
    by_count = counts.groupBy(F.col("count").alias("times"))
    histogram = by_count.agg(
        F.expr("count(*) AS tokens"), F.expr("sum(64 + octet_length(token)) AS bytes")
    ).collect()
    max_tail_count = _largest_tail_count(histogram, shape.word_leaves - 1)
    in_head = (F.col("count") > max_tail_count) | (F.col("token") == END)
    lexicon = _build_lexicon(shape, counts.filter(in_head), counts.filter(~in_head))
    model = LanguageModel(
        lexicon=lexicon,
        tail=counts.filter(~in_head).select("token", "count"),
        tail_bytes=sum(row.bytes for row in histogram if row.times <= max_tail_count),
        train_tokens=sum(row.times * row.tokens for row in histogram),
        distinct_tokens=sum(row.tokens for row in histogram),
        weights=_init_network(lexicon, training.seed).weights,
    )

    hashed_docs = docs.select(
        F.xxhash64(F.lit(training.seed), "doc_id", "text").alias("draw"), "text"
    )
    bounds = [
        round(_DRAW_RANGE * total / sum(training.phases))
        for total in accumulate(training.phases, initial=0)
    ]
    for (low, high), rate in zip(
        pairwise(bounds), np.geomspace(*training.rates, len(training.phases)).tolist()
    ):
        num_shards = math.ceil(
            model.train_tokens * (high - low) / _DRAW_RANGE / training.shard_tokens
        )
        if num_shards := min(num_shards, training.max_shards):
            phase_docs = hashed_docs.filter(
                F.pmod("draw", F.lit(_DRAW_RANGE)).between(low, high - 1)
            )
            model = replace(
                model,
                weights=_train_phase(phase_docs, num_shards, model, training, rate),
            )
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log-likelihood of each ``text`` without truncation. Texts are read once and never shuffled.

    Each input row produces one output row, including duplicates and rows with a null id. A null or empty text is
    scored as just the end token. Other columns are ignored, and empty input yields no rows.

    Returns:
        ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training; ``score``, the model's log10
        probability of the text; ``network_score``, the same without the tail words' shares of their spelling
        buckets; and ``base_score``, the log10 probability under an add-one smoothed unigram baseline.
    """
    score_udf = batched_udf(
        partial(_score, model.lexicon, model.weights),
        _SCORE_SCHEMA,
        _SCORING_BATCH_BYTES,
    )
    scored = docs.select("doc_id", score_udf("text").alias("scored"))
    scored = materialize_to_parquet(
        scored.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "scored.*"
        ),
        "text-scores",
    )

    # Only tail words are shuffled. They were all rare in training; if one is a hot key here, AQE can
    # split the skewed partition because both sides of the join are read directly from storage.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_in_memory = model.tail_bytes / num_partitions <= _HASHED_BYTES_PER_TASK
    tail_stats = (
        scored.filter("tail != ''")
        .select("row", F.explode(F.split("tail", " ")).alias("token"))
        .join(model.tail.hint("shuffle_hash" if fits_in_memory else "merge"), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("tail_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("tail_log_counts"),
        )
    )
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return (
        scored.join(tail_stats, "row", "left")
        .fillna(0, ["tail_known", "tail_log_counts"])
        .select(
            "doc_id",
            "n_tokens",
            F.expr("head_known + tail_known AS n_known"),
            (
                F.expr("head_log_counts + tail_log_counts")
                - F.col("n_tokens") * log_total
            ).alias("base_score"),
            F.expr("network_score + tail_log_counts - tail_log_mass AS score"),
            "network_score",
        )
    )


def _largest_tail_count(histogram: list[Row], max_head_size: int) -> int:
    """Return the lowest count threshold at which the more frequent tokens fit the head size and broadcast limits.

    Words that occur once always stay in the tail, so the network learns how often to expect an unseen word.
    """
    num_tokens = total_bytes = 0
    for row in sorted(histogram, reverse=True):
        num_tokens = num_tokens + row.tokens
        total_bytes = total_bytes + row.bytes
        if num_tokens > max_head_size or total_bytes > BROADCAST_BYTES:
            return row.times
    return 1


def _build_lexicon(shape: NetworkShape, head: DataFrame, tail: DataFrame) -> Lexicon:
    head_table = head.select("token", "count").toArrow()
    is_end = pc.equal(head_table["token"], END)
    words = head_table.filter(pc.invert(is_end)).sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = pa.concat_arrays(
        [pa.array([END]), *words["token"].cast(pa.string()).chunks]
    )
    counts = np.append(
        head_table["count"].filter(is_end).to_numpy().sum(), words["count"].to_numpy()
    )

    spelling_mass = np.ones(shape.spelling_leaves, np.int64)
    for spelling, total in (
        tail.groupBy("spelling").agg(F.expr("sum(count + 1)")).collect()
    ):
        spelling_mass[spelling] += total
    ranks = np.arange(len(tokens))
    spelling_inputs = shape.word_inputs + _spelling_codes(shape, tokens)[1]
    inputs = np.where(ranks < shape.word_inputs, START + ranks, spelling_inputs)
    inputs = inputs.astype(
        np.min_scalar_type(shape.word_inputs + shape.spelling_inputs)
    )
    return Lexicon(
        shape, tokens, counts, inputs, _assign_leaves(shape, tokens), spelling_mass
    )


def _assign_leaves(shape: NetworkShape, head: pa.Array) -> np.ndarray:
    """Assign each head token a class tree leaf, placing more frequent tokens in shallower classes.

    Tokens of the same depth are split evenly by prefix for the class and first level, by suffix for the second
    level, and by frequency rank for any deeper levels.
    """
    sort_keys = [
        pc.rank(strings).to_numpy() for strings in (head, pc.utf8_reverse(head))
    ]
    leaves = np.zeros(len(head), np.int64)
    tier_start = 0
    for depth, num_classes in enumerate(shape.word_classes, 1):
        tier = slice(tier_start, tier_start + num_classes * shape.branches**depth)
        nodes = leaves[tier]
        for level in range(depth):
            fanout = shape.branches * (1 if level else num_classes)
            order = np.lexsort(
                (*(key[tier] for key in sort_keys[level : level + 1]), nodes)
            )
            parents = nodes[order]
            rank_in_parent = np.arange(len(order)) - np.searchsorted(parents, parents)
            nodes[order] = (
                parents * fanout
                + rank_in_parent * fanout // np.bincount(parents)[parents]
            )
        nodes += tier_start
        tier_start = tier.stop
    return leaves.astype(np.int32)


def _init_network(lexicon: Lexicon, seed: int) -> GRUNetwork:
    word_mass = np.bincount(
        lexicon.leaves, lexicon.counts + 1, lexicon.shape.word_leaves
    )
    return GRUNetwork.untrained(
        lexicon.shape, np.append(word_mass, lexicon.spelling_mass), seed
    )


def _train_phase(
    phase_docs: DataFrame,
    num_shards: int,
    model: LanguageModel,
    training: TrainingConfig,
    rate: float,
) -> np.ndarray:
    """Train one replica per shard and return the averaged weights. Averaging is distributed by weight slice."""
    shard_id = F.pmod(F.shiftright("draw", 32), F.lit(num_shards)).cast("int")
    replicas = (
        phase_docs.repartitionById(num_shards, shard_id)
        .sortWithinPartitions("draw", "text")
        .mapInArrow(
            partial(_train_replica, model.lexicon, model.weights, training, rate),
            "start int, shard bigint, tokens bigint, weights binary",
        )
    )
    slices = (
        replicas.groupBy("start")
        .applyInArrow(_average_replicas, "start int, weights binary")
        .toArrow()
        .sort_by("start")
    )
    return (
        np.frombuffer(b"".join(slices["weights"].to_pylist()), np.float32)
        if len(slices)
        else model.weights
    )


def _train_replica(
    lexicon: Lexicon,
    weights: np.ndarray,
    training: TrainingConfig,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    network = GRUNetwork(lexicon.shape, weights.copy())
    optimizer, tokens_seen = Adam(network.weights), 0
    for texts in rebatch_by_size(
        (batch["text"] for batch in chain([first_batch], batches)),
        _TRAINING_BATCH_BYTES,
    ):
        words = _tokenize(texts).flatten()
        tokens = _encode(lexicon, *_lookup_head_ranks(words, lexicon.head))
        tokens_seen += len(words)
        # Keep the earlier lane count for a short final batch, or its many small updates would undo prior training.
        num_lanes = min(
            math.ceil(tokens_seen / (_UPDATES_PER_BATCH * training.window)),
            training.max_lanes,
            len(words),
        )
        network.train(tokens, optimizer, rate, num_lanes, training.window)
    starts = range(0, len(weights), _WEIGHTS_PER_SLICE)
    yield pa.record_batch(
        {
            "start": pa.array(starts, pa.int32()),
            "shard": pa.repeat(first_batch["draw"][0], len(starts)),
            "tokens": pa.repeat(tokens_seen, len(starts)),
            "weights": [
                network.weights[start : start + _WEIGHTS_PER_SLICE].tobytes()
                for start in starts
            ],
        }
    )


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Average one weight slice across replicas, weighting by token count and summing in a deterministic order."""
    copies = copies.sort_by("shard")
    token_counts = copies["tokens"].to_numpy()
    weighted_slices = zip(token_counts / token_counts.sum(), copies["weights"])
    mean = sum(
        fraction * np.frombuffer(weights.as_buffer(), np.float32)
        for fraction, weights in weighted_slices
    )
    return pa.table(
        {"start": copies["start"][:1], "weights": [mean.astype(np.float32).tobytes()]}
    )


def _count_tokens(
    shape: NetworkShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in rebatch_by_size(
        (batch["text"] for batch in batches), _TOKENIZE_BATCH_BYTES
    ):
        tokens, counts = _tokenize(texts).flatten().value_counts().flatten()
        yield pa.record_batch(
            [tokens, _spelling_codes(shape, tokens)[0], counts],
            ["token", "spelling", "count"],
        )


def _score(lexicon: Lexicon, weights: np.ndarray, texts: pa.Array) -> pa.StructArray:
    """Compute per-text score components, treating tail words as unseen and returning them in ``tail``."""
    tokens, chunk_stats = zip(
        *(
            _prepare_scoring_inputs(lexicon, chunk)
            for chunk in rebatch_by_size([texts], _TOKENIZE_BATCH_BYTES)
        )
    )
    fields = {
        name: pa.concat_arrays([pa.array(stats[name]) for stats in chunk_stats])
        for name in chunk_stats[0]
    }
    tokens = TokenBatch(*map(np.concatenate, zip(*tokens)))
    offsets = counts_to_offsets(fields["n_tokens"].to_numpy())
    log_likelihoods = run_sums(
        GRUNetwork(lexicon.shape, weights).log_likelihoods(tokens, offsets),
        offsets,
        np.float64,
    )
    return make_struct_array(**fields, network_score=log_likelihoods / math.log(10))


def _prepare_scoring_inputs(
    lexicon: Lexicon, texts: pa.Array
) -> tuple[TokenBatch, dict[str, np.ndarray | pa.Array]]:
    """Return the encoded texts and all :func:`_score` fields except ``network_score``."""
    words = _tokenize(texts)
    offsets = counts_to_offsets(words.value_lengths().to_numpy())
    ranks, tail_words = _lookup_head_ranks(words.flatten(), lexicon.head)
    tokens = _encode(lexicon, ranks, tail_words)
    tail_indices = np.flatnonzero(ranks < 0)
    tail_offsets = np.searchsorted(tail_indices, offsets)
    log_mass = np.log10(lexicon.spelling_mass)[
        tokens.leaves[tail_indices] - lexicon.shape.word_leaves
    ]
    return tokens, {
        "n_tokens": np.diff(offsets),
        "head_known": np.diff(offsets)
        - np.diff(tail_offsets)
        - (lexicon.counts[0] == 0),
        "head_log_counts": run_sums(
            np.append(np.log10(lexicon.counts + 1), 0).take(ranks), offsets
        ),
        "tail_log_mass": run_sums(log_mass, tail_offsets),
        "tail": pc.binary_join(
            pa.LargeListArray.from_arrays(tail_offsets, tail_words),
            pa.scalar(" ", tail_words.type),
        ),
    }


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. A trailing space is appended so that the split emits the empty string as the end token."""
    texts = pc.binary_join_element_wise(
        texts.fill_null(""), pa.scalar(END, texts.type), pa.scalar(" ", texts.type)
    )
    texts = pc.ascii_ltrim_whitespace(texts)
    texts = pc.ascii_lower(texts)
    return pc.ascii_split_whitespace(texts)


def _lookup_head_ranks(words: pa.Array, head: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each word's index in ``head`` (-1 if missing) and the unmatched words."""
    ranks = pc.index_in(words, head)
    return ranks.fill_null(-1).to_numpy(), words.filter(ranks.is_null())


def _spelling_codes(
    shape: NetworkShape, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's spelling bucket and spelling input id.

    Both are derived from the word's first two and last two bytes; the bucket also uses its length.
    """
    data, offsets = raw_bytes(pc.binary_replace_slice(words, 0, 0, "  "))
    data = np.append(data, np.uint8([32, 32]))
    byte_pairs = [
        data[pos].astype(np.uint64) << np.uint64(8) | data[pos + 1]
        for pos in (offsets[:-1] + 2, offsets[1:] - 2)
    ]
    prefix_hashes, suffix_hashes = (
        extend_hashes(pair, np.uint64(0)) for pair in byte_pairs
    )
    levels = [
        hash_to_bucket(hashes, shape.branches + 1) - 1
        for hashes in (prefix_hashes, suffix_hashes)
    ]
    levels += [
        np.diff(offsets) // shape.branches**power % shape.branches
        for power in range(len(shape.word_classes))
    ]
    spelling = np.ravel_multi_index(
        levels[: len(shape.word_classes)], [shape.branches] * len(shape.word_classes)
    )
    return (
        spelling.astype(np.int32),
        hash_to_bucket(
            extend_hashes(prefix_hashes, byte_pairs[1]), shape.spelling_inputs + 1
        )
        - 1,
    )


def _encode(lexicon: Lexicon, ranks: np.ndarray, tail_words: pa.Array) -> TokenBatch:
    """Encode the output of :func:`_lookup_head_ranks` as inputs and targets for next-token prediction."""
    shape = lexicon.shape
    tail_indices = np.flatnonzero(ranks < 0)
    inputs = lexicon.inputs.take(ranks)
    leaves = lexicon.leaves.take(ranks)
    spelling, spelling_input = _spelling_codes(shape, tail_words)
    inputs[tail_indices], leaves[tail_indices] = (
        shape.word_inputs + spelling_input,
        shape.word_leaves + spelling,
    )
    return TokenBatch(np.roll(inputs, 1), leaves)
