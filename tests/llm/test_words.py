import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flockplan.llm import frames
from flockplan.llm.batches import rebatch_by_size
from flockplan.llm.learning import SampleLimits, pack_time_major, sample_labelled_texts
from flockplan.llm.words import TokenizedTexts, counts_to_offsets, subword_features
from flockplan.session import create_literal_df
from tests.llm.samples import get_executed_plan, split_words

TEXTS = st.lists(st.none() | st.text("aB É\t\n\x0b\x1c \x00🙂"), min_size=1)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_tokenization_matches_regex_reference(texts, lowercase):
    tokenized = TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string())[1:], lowercase
    )
    decoded = [
        tokenized.vocabulary.take(ids).to_pylist()
        for ids in np.split(tokenized.ids, tokenized.offsets[1:-1])
    ]
    assert decoded == [split_words(text, lowercase) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 60))
def test_rebatching_preserves_texts_and_respects_byte_limit(texts, max_bytes):
    input_batches = [pa.array(part, pa.string()) for part in (texts[:2], [], texts[2:])]
    batches = [batch.to_pylist() for batch in rebatch_by_size(input_batches, max_bytes)]
    assert sum(batches, []) == texts
    assert all(
        len(batch) == 1 or len("".join(filter(None, batch)).encode()) <= max_bytes
        for batch in batches
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1))
def test_time_major_packing_places_each_position_one_step_after_its_predecessor(
    lengths,
):
    order, batch_sizes = pack_time_major(counts_to_offsets(lengths))
    steps = np.split(order, counts_to_offsets(batch_sizes)[1:-1])
    assert sorted(order) == list(range(sum(lengths)))
    assert all(
        (step == prev_step[: len(step)] + 1).all()
        for prev_step, step in zip(steps, steps[1:])
    )


def test_subword_features_depend_only_on_the_word():
    features, offsets = subword_features(
        pa.array(["été", "x", "été"]), range(2, 5), 1 << 20
    )
    first, short, duplicate = (
        part[part > 0].tolist() for part in np.split(features, offsets[1:-1], axis=1)
    )
    assert first == duplicate
    assert (len(set(first)), len(short)) == (4 + 3 + 2, 2 + 1)


def test_sampling_is_bounded_deterministic_and_does_not_truncate_texts(spark):
    rows = [(f"text {i:04d}", "rare" if i < 20 else "common") for i in range(1000)]
    invalid_rows = [(None, "rare"), ("x", None), ("y" * 999, "rare")]
    docs_df = create_literal_df(
        spark, [*rows, *rows, *invalid_rows], "text string, kind string"
    )
    texts, labels = sample_labelled_texts(
        docs_df, "kind", SampleLimits(rows=100, bytes=9 * 30), seed=1
    )
    assert len(texts) == 30 and set(zip(texts.to_pylist(), labels)) <= set(rows)
    assert (
        sample_labelled_texts(
            docs_df.repartition(5), "kind", SampleLimits(rows=100, bytes=9 * 30), seed=1
        )[0]
        == texts
    )
    _, labels = sample_labelled_texts(
        docs_df, "kind", SampleLimits(rows=30, bytes=900), seed=1, balanced=True
    )
    assert labels.count("rare") == labels.count("common") == 15


def test_filter_by_keys_shuffles_above_broadcast_threshold(spark, monkeypatch):
    df = spark.range(10**9)
    keys_df = spark.range(10**8)
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 5)
    assert "Broadcast" not in get_executed_plan(
        frames.filter_by_keys(df, keys_df, ["id"])
    )
    assert (
        frames.filter_by_keys(
            spark.range(9), spark.range(7), ["id"], keep=False
        ).count()
        == 2
    )
