"""Licence notices against a plain search of word sequences and blocks."""

import re

import pytest

from ordermart.llm import license_scan
from ordermart.llm.license_scan import NAMES, NOTICES, Template, find_templates

# Texts made up for these tests.
TEXTS = ["Released under the MIT License.", "mit  license mit-LICENSE; MIT licenses", None, "", "...", "license mit", "é mit license é",
         "filler " * 500 + NOTICES[0].text + " filler" * 500, NOTICES[0].text.replace("free of charge", "for nothing"),
         "GNU General\nPublic License " * 60, "x" * 3_000 + " apache license", " ".join(NOTICES[0].text.split()[::2])]


@pytest.mark.parametrize("block", [1 << 19, 100])
def test_matches_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(license_scan, "BLOCK", block)
    templates = NAMES + NOTICES[:1]
    docs = spark.createDataFrame([(i if i else None, t, "clash", "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, n_words string")
    found = {r.doc_id or 0: r for r in find_templates(docs, templates, percent=90).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    half = max(len(words(t.text)) for t in templates)
    for i, text in enumerate(TEXTS):
        text, expected = words(text), set()
        for number, template in enumerate(templates):
            wanted = words(template.text)
            if template.exact:
                expected |= {(number, k) for k in range(len(text)) if text[k:k + len(wanted)] == wanted}
            else:
                expected |= {(number, k) for k in range(0, len(text), half)
                             if 10 * len(set(wanted) & set(text[k:k + 2 * half])) >= 9 * len(set(wanted))}
        assert found[i].n_words == len(text)
        assert sorted((m.template, k) for m in found[i].matches for k in m.words) == sorted(expected)


def test_an_empty_table_has_no_matches(spark):
    assert find_templates(spark.createDataFrame([], "doc_id long, text string"), [Template("mit", "mit license")]).count() == 0
