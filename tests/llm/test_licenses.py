import random
import re

import pytest

from flockplan.llm import queries, queries_sql
from flockplan.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from flockplan.llm.licenses import scan_licenses
from flockplan.session import create_literal_df
from tests.helpers import to_multiset
from tests.llm.samples import (
    collect_sorted,
    get_executed_plan,
    run_sql,
    create_texts_df,
)

# Synthetic sentences mapped to their expected license labels.
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License,\n   Version 2.0 (the License).": {"apache-2"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
    "Free under the GNU Lesser General Public License, version 3.": {"lgpl"},
    " * Permission is hereby granted, free of cost, to any person obtaining a copy\n * of this software and associated "
    'documentation files (the "Software"), to deal\n * in the Software without restriction': {
        "mit"
    },
    "We all met under the tree.\nMIT had reserved it.\n\nDriving rights need a license.": set(),
    "The driver was licensed under state law and the 250 cc bike was made by hand.": set(),
    "We reserved a table for all of the guests who came to talk about civil rights.": set(),
    "Copyright Example SA, licensed under CC BY 4.0.": {"cc-by"},
    "Release 2 is distributed under the GNU General Public License, version 3.": {
        "gpl-3"
    },
    "Version 3 of the tool comes under the terms of the GNU General Public License version 2.": {
        "gpl-2"
    },
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {
        "cc-by-sa"
    },
    "# Widget is free software; you may redistribute it and/or modify it under the terms of the\n# GNU General Public "
    "License as published by the Free Software Foundation; either\n"
    "# version 2 of the License, or any later version.": {"gpl-2"},
    "Redistribution and use of this tool in source and binary forms, with or without changes, are permitted "
    "provided that the following conditions are met": {"bsd"},
}


def test_mentions_match_sql_reference(spark, corpus_dir):
    columns, expected = run_sql(
        f"{corpus_dir}/documents.parquet", queries_sql.LICENSE_MENTIONS
    )
    result_df = queries.license_labels(spark, corpus_dir)
    assert to_multiset(result_df.select(*columns)) == to_multiset(expected)
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0.9 <= row.score <= 1) if row.labels else row.score == 0
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_mentions_match_python_reference(spark, corpus_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.license_labels(spark, corpus_dir).collect()
    }
    for doc in corpus:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), doc["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        mentions = [
            (offset, label)
            for offset in range(len(words))
            for phrase, label in PHRASES.items()
            if words[offset : offset + len(phrase.split())] == phrase.split()
        ]
        offset_bounds = (mentions[0][0], mentions[-1][0]) if mentions else (None, None)
        labels = ",".join(sorted({label for _, label in mentions}))
        assert rows_by_id[doc["doc_id"]][1:6] == (
            len(words),
            len(mentions),
            *offset_bounds,
            labels,
        )


def test_notices_match_only_expected_labels(spark):
    expected = NOTICES | {template.text: {template.label} for template in TEMPLATES}
    rows = collect_sorted(scan_licenses(create_texts_df(spark, expected)))
    assert {
        text: {match.label for match in row.matches}
        for text, row in zip(expected, rows)
    } == expected


@pytest.mark.parametrize(
    ("threshold", "token_words"),
    [(0.3, 1), (0.7, 1), (1, 1), (0.4, 2), (0.8, 2), (0.5, 3)],
)
def test_containment_join_matches_brute_force(spark, threshold, token_words):
    def build_shingles(words):
        return set(zip(*(words[offset:] for offset in range(token_words))))

    def generate_block():
        noisy_template = [
            word if rng.random() < 0.85 else "w15"
            for word in rng.choice(templates).text.split()
        ]
        return rng.choices(
            vocab, range(1, 17), k=rng.randint(1, 25)
        ) + noisy_template * rng.randrange(2)

    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(16)]
    templates = [
        LicenseTemplate(f"t{size}", " ".join(rng.sample(vocab[:13], size)))
        for size in (3, 4, 5, 7, 10)
    ]
    docs = [[generate_block() for _ in range(3)] for _ in range(100)]
    texts = [
        "\n\n".join(" ".join(block).upper() for block in blocks) for blocks in docs
    ]
    rows = collect_sorted(
        scan_licenses(
            create_texts_df(spark, texts), templates, threshold, {}, token_words
        )
    )
    template_shingles = {
        template.label: build_shingles(template.text.split()) for template in templates
    }
    for blocks, row in zip(docs, rows, strict=True):
        candidates = [
            (
                sum(map(len, blocks[:i])),
                len(block),
                label,
                len(build_shingles(block) & shingles) / len(shingles),
            )
            for i, block in enumerate(blocks)
            for label, shingles in template_shingles.items()
        ]
        assert to_multiset(row.matches) == to_multiset(
            match for match in candidates if match[-1] >= threshold
        )
    assert sum(len(row.matches) for row in rows) > 30


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    two_mentions = "CC.\n\nBY_nc cc cc by nc é cc by ncé cc by"
    rows = [
        (1, None),
        (2, ""),
        (None, two_mentions),
        (3, two_mentions),
        (3, two_mentions),
        (4, "Word.\n" * 100_000 + "cc by nc"),
    ]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string")
    docs_df = docs_df.selectExpr("*", "1 AS row", "2 AS words", "3 AS split")
    result_df = scan_licenses(docs_df).selectExpr(
        "doc_id", "n_words", "mentions.first_word", "size(matches)"
    )
    expected_duplicates = [(doc_id, 13, [0, 4], 0) for doc_id in (None, 3, 3)]
    assert to_multiset(result_df) == to_multiset(
        [(1, 0, [], 0), (2, 0, [], 0), *expected_duplicates, (4, 100_003, [100_000], 0)]
    )
    assert scan_licenses(docs_df.limit(0)).collect() == []
