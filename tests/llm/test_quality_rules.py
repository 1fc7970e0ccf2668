import random
from collections import Counter
from itertools import pairwise

from flockplan.llm import queries, queries_sql
from flockplan.llm.quality_rules import (
    BOILERPLATE,
    LineRules,
    evaluate_line_quality,
    clean_and_filter_documents,
)
from tests.helpers import to_multiset
from tests.llm.samples import (
    collect_sorted,
    get_executed_plan,
    generate_prose,
    run_sql,
    generate_words,
    create_texts_df,
    split_words,
)

# Synthetic low-quality lines mapped to the rules they violate.
LOW_QUALITY_LINES = {
    "Home | News | Shop | Contact.": {"navigation"},
    "Start » Garden » Tools": {"navigation", "punctuation"},
    "a heading without an end": {"punctuation"},
    "BUY!! NOW!! CHEAP!! DEALS!!": {"punctuation"},
    "This site USES COOKIES to work.": {"boilerplate"},
    "buy buy buy buy buy now.": {"boilerplate"},
}


def find_violated_rules(line, previous_lines):
    words, symbols = split_words(line), set("!?#*$%&@=~^+")
    sentence_ends = [
        word
        for word in words
        if word.rstrip("\"'”’»)]").endswith(tuple(".!?…।؟"))
        or set(word) & set("。！？")
    ]
    num_noisy_words = sum(
        any(set(pair) <= symbols for pair in pairwise(word)) for word in words
    )
    num_adjacent_repeats = sum(prev_word == word for prev_word, word in pairwise(words))
    violations = {
        "punctuation": words
        and (
            not sentence_ends
            or (num_noisy_words >= 2 and num_noisy_words > 0.3 * len(words))
        ),
        "navigation": sum(word in [*"|•·»›>/", "::", ">>"] for word in words)
        > 0.2 * len(words),
        "boilerplate": (
            num_adjacent_repeats >= 3 and num_adjacent_repeats > 0.4 * len(words)
        )
        or (len(words) >= 3 and line in previous_lines)
        or (len(words) <= 25 and any(phrase in line.lower() for phrase in BOILERPLATE)),
    }
    return {rule for rule, is_violated in violations.items() if is_violated}


def plain_verdict(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    line_violations = [
        find_violated_rules(line, lines[:i]) for i, line in enumerate(lines)
    ]
    clean_text = "\n".join(
        line for line, rules in zip(lines, line_violations) if not rules
    )
    chars = "".join(words)
    retained_chars = "".join(split_words(clean_text))
    nonblank_lines = [line for line in lines if split_words(line)]
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        *(
            len(words),
            len(chars),
            sum(map(chars.count, "#*$%&|<>")),
            len(nonblank_lines) - len(set(nonblank_lines)),
            num_repeated_words,
        ),
        *(base_failed, not base_failed and 2 * len(retained_chars) >= len(chars)),
        *(
            sum(rule in rules for rules in line_violations)
            for rule in ("punctuation", "navigation", "boilerplate")
        ),
        *(
            (len(chars) - len(retained_chars)) / max(len(chars), 1),
            None if text is None else clean_text,
        ),
    )


def test_line_quality_matches_python_reference(spark, corpus):
    rng = random.Random(3)
    fragments = [
        "|",
        "::",
        "so",
        "so",
        "so",
        "on.",
        "(end.)",
        "终。x",
        "$$",
        "a!?",
        "Click here",
        "\n",
        "\n",
        "\t",
    ]
    lines = [
        *LOW_QUALITY_LINES,
        "",
        *(generate_prose(rng, 1) for _ in range(20)),
        *(" ".join(rng.choices(fragments, k=12)) for _ in range(30)),
    ]
    texts = [
        *(doc["text"] for doc in corpus),
        *("\n".join(rng.choices(lines, k=9)) for _ in range(300)),
    ]
    rows = collect_sorted(evaluate_line_quality(create_texts_df(spark, texts)))
    assert [row[2:] for row in rows] == list(map(plain_verdict, texts))


def test_statistics_match_sql_reference(spark, corpus_dir):
    columns, expected = run_sql(
        f"{corpus_dir}/documents.parquet", queries_sql.TEXT_STATISTICS
    )
    result_df = queries.line_quality(spark, corpus_dir)
    assert to_multiset(result_df.select(*columns)) == to_multiset(expected)
    assert result_df.filter("base_failed AND kept").count() == 0


def test_each_rule_removes_only_violating_lines(spark):
    rng = random.Random(0)
    prefix = generate_prose(rng, 3) + "\n"
    suffix = generate_prose(rng, 3) + "\nWhat?! He said so. Then a tag"
    texts = [
        f"{prefix}\n{line}\n{suffix}"
        for line in [*LOW_QUALITY_LINES, prefix.split("\n")[0]]
    ]
    for row, expected_rules in zip(
        collect_sorted(evaluate_line_quality(create_texts_df(spark, texts))),
        [*LOW_QUALITY_LINES.values(), {"boilerplate"}],
    ):
        assert {
            rule
            for rule in ("punctuation", "navigation", "boilerplate")
            if row[f"n_{rule}_lines"]
        } == expected_rules
        assert (row.kept, row.clean_text) == (True, f"{prefix}\n{suffix}")


def test_quality_thresholds_are_inclusive(spark):
    words = [f"w{i:03d}." for i in range(200)]
    half_repeated = words[:15] + words[30:60] + words[:15]
    texts = [
        *map(
            " ".join,
            (words[:50], words[:49], half_repeated, half_repeated[:44] + words[:15]),
        )
    ]
    texts += [f"{texts[0]}\n{'x' * 250}", f"{texts[0]}\n{'x' * 251}"]
    rows = collect_sorted(evaluate_line_quality(create_texts_df(spark, texts)))
    assert [row.kept for row in rows] == [True, False] * 3
    assert [row.base_failed for row in rows] == [False, True, False, True, False, False]


def test_drops_labelled_low_quality_documents_and_retains_clean_ones(spark, sample_dir):
    evaluated_df = queries.line_quality(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    retained_counts = dict(
        evaluated_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg({"kept": "count_if"})
        .collect()
    )
    assert retained_counts[0] <= 0.02 * evaluated_df.filter("quality = 0").count()
    assert (
        retained_counts[1]
        >= 0.99 * evaluated_df.filter("quality = 1 AND n_words >= 50").count()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = " ".join(generate_words(random.Random(1), 400_000)) + "."
    docs_df = create_texts_df(spark, [None, "", "\n \n", long_text, long_text])
    docs_df = docs_df.selectExpr("*", "'x' AS kept", "1 AS _fields", "2 AS _verdict")
    rows = collect_sorted(evaluate_line_quality(docs_df, LineRules(min_words=0)))
    assert [(row.n_words, row.kept, row["_fields"]) for row in rows] == [
        (0, False, 1)
    ] * 3 + [(400_000, True, 1)] * 2
    assert all(row.clean_text == row.text for row in rows)
    cleaned_df = clean_and_filter_documents(docs_df)
    assert to_multiset(cleaned_df) == to_multiset(
        (doc_id, long_text, "x", 1, 2) for doc_id in (3, 4)
    )
    assert get_executed_plan(cleaned_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(cleaned_df)
    assert clean_and_filter_documents(docs_df.limit(0)).collect() == []
