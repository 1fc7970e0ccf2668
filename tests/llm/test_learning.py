from collections import Counter

import pytest

from flockplan.llm.learning import SampleLimits, sample_labelled_texts
from flockplan.session import create_literal_df


def create_labelled_df(spark, *specs):
    """Create a DataFrame with ``count`` distinct synthetic texts of ``size`` bytes per ``(label, count, size)``."""
    rows = [
        (f"{label}{i}".ljust(size, "."), label)
        for label, count, size in specs
        for i in range(count)
    ]
    return create_literal_df(spark, rows, "text string, kind string")


def count_bytes_by_label(texts, labels) -> Counter:
    return sum(
        (Counter({label: len(text)}) for text, label in zip(texts.to_pylist(), labels)),
        Counter(),
    )


@pytest.mark.parametrize("balanced", [False, True])
def test_long_texts_do_not_exhaust_byte_budget(spark, balanced):
    docs_df = create_labelled_df(spark, ("a", 20, 10), ("b", 20, 10), ("a", 30, 900))
    sample = sample_labelled_texts(
        docs_df, "kind", SampleLimits(rows=100, bytes=1000), seed=0, balanced=balanced
    )
    assert count_bytes_by_label(*sample) == {"a": 200, "b": 200}


def test_label_with_only_long_texts_gets_equal_byte_budget(spark):
    docs_df = create_labelled_df(spark, ("a", 200, 10), ("b", 5, 250))
    sample = sample_labelled_texts(
        docs_df, "kind", SampleLimits(rows=100, bytes=1000), seed=0, balanced=True
    )
    assert count_bytes_by_label(*sample) == {"a": 500, "b": 500}


def test_minority_and_majority_labels_get_equal_byte_budgets(spark):
    docs_df = create_labelled_df(spark, ("a", 9000, 10), ("b", 300, 20), ("c", 4, 10))
    sample = sample_labelled_texts(
        docs_df, "kind", SampleLimits(rows=100, bytes=1000), seed=0, balanced=True
    )
    assert count_bytes_by_label(*sample) == {"a": 480, "b": 480, "c": 40}
