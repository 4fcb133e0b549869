"""Tests for licence detection, using a naive phrase search as the reference."""

import math
import random
import re
from collections import Counter
from itertools import accumulate, compress, product

import pytest

from starweave.llm import licenses, queries
from starweave.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpus import create_documents_df, collect_sorted_tuples

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def build_expected_report(text):
    words = re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_mentions_match_naive_search(spark, as_tables):
    rng = random.Random(3)
    fragments = "Under the|MIT|license|Apache License,|Version 2.0|CC|by-NC|É|\n".split(
        "|"
    )
    texts = [None, "", "under the", "MIT License", "cc by nc " * 20_000, "cc by\xa0nc"]
    texts += [" ".join(rng.choices(fragments, k=30)) for _ in range(400)]
    docs = create_documents_df(spark, list(enumerate(texts)))
    rows = queries.license_scan(spark, as_tables(documents=docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:6] == build_expected_report(texts[row.doc_id])
        assert (row.labels, row.score) == (row.base_labels, 1.0 if row.n_base else 0.0)


def test_matching_allows_rewording_but_requires_key_phrases(spark):
    grant_clause = "Permission is hereby granted, free of charge, to {} obtaining a copy of this software"
    rights_clause = (
        " and associated documentation files, to deal in the Software {} restriction"
    )
    texts = [
        "Intro. "
        + grant_clause.format("anybody at all")
        + rights_clause.format("without"),
        grant_clause.format("any person") + rights_clause.format("with some"),
        "It is licensed under the GNU General Public License (GPL), version 3.",
        "Licensed under the GNU General Public License",
        "version 3 is in the next document",
    ]
    scanned_df = licenses.scan_licenses(
        create_documents_df(spark, list(enumerate(texts))).repartition(1)
    )
    (reworded,), negated, (gpl,), truncated, remainder = (
        row.matches for row in sorted(scanned_df.collect())
    )
    assert (reworded.label, reworded.start) == ("mit", 1) and 0.6 < reworded.score < 1
    assert (gpl.label, gpl.start, gpl.score) == ("gpl-3", 5, 1.0)
    assert negated == truncated == remainder == []


def test_rare_words_score_higher_than_common_words(spark):
    texts = ["key rare", "key common", *["common"] * 20]
    template = LicenseTemplate("own", "{key} rare common")
    scanned_df = licenses.scan_licenses(
        create_documents_df(spark, list(enumerate(texts))), [template], 0
    )
    rare_score, common_score = (
        row.matches[0].score for row in sorted(scanned_df.collect())[:2]
    )
    assert rare_score > common_score


def test_scan_preserves_rows_with_null_or_duplicate_ids(spark):
    docs = create_documents_df(spark, [(None, "a b"), (1, "a"), (1, "a"), (2, None)])
    expected = [(1, 1), (1, 1), (2, 0), (None, 2)]
    assert (
        collect_sorted_tuples(licenses.scan_licenses(docs), "doc_id", "n_words")
        == expected
    )
    with pytest.raises(ValueError, match="key phrases"):
        licenses.scan_licenses(docs, [LicenseTemplate("own", "nothing is mandatory")])


def test_labels_and_scores_match_brute_force_on_random_corpus(spark):
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    rng, docs = random.Random(4), []
    for template in TEMPLATES * 5:
        edits = (
            rng.choice([[word]] * 25 + [[], ["x", word]])
            for word in tokenize(template.text)
        )
        docs.append(["x"] * rng.randrange(3) + sum(edits, []))
    doc_freq = Counter(word for words in docs for word in set(words))

    expected = {}
    for template, (doc_id, words) in product(TEMPLATES, enumerate(docs)):
        template_words, parts = tokenize(template.text), re.split("[{}]", template.text)
        ends = list(accumulate(len(tokenize(part)) for part in parts))
        key_phrases = [range(start, end) for start, end in zip(ends[::2], ends[1::2])]
        idf_weights = [
            1 + math.log((1 + len(docs)) / (1 + doc_freq[word]))
            for word in template_words
        ]
        words_by_pos, shifts = dict(enumerate(words)), range(-4, 5)

        def matches_at(
            positions, offset, words_by_pos=words_by_pos, template_words=template_words
        ):
            return all(
                words_by_pos.get(offset + pos) == template_words[pos]
                for pos in positions
            )

        for start in range(len(words)):
            offset = start - key_phrases[0][0]
            phrase_matches = (
                any(matches_at(phrase, offset + shift) for shift in shifts)
                for phrase in key_phrases[1:]
            )
            if matches_at(key_phrases[0], offset) and all(phrase_matches):
                word_matches = (
                    any(matches_at([n], offset + shift) for shift in shifts)
                    for n in range(len(template_words))
                )
                if (
                    score := sum(compress(idf_weights, word_matches)) / sum(idf_weights)
                ) >= 0.6:
                    expected.setdefault(doc_id, []).append(
                        (start, template.label, round(score, 9))
                    )

    scanned_df = licenses.scan_licenses(
        create_documents_df(spark, list(enumerate(map(" ".join, docs))))
    )
    for row in scanned_df.collect():
        actual = [
            (match.start, match.label, round(match.score, 9)) for match in row.matches
        ]
        assert sorted(actual) == sorted(expected.get(row.doc_id, []))
    assert len(docs) / 2 < len(expected) < len(docs)
