"""Entities against plain regular expressions, and disclosure. All personal data is made up."""

import random
import re
from collections import Counter, defaultdict
from math import log

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    get_executed_plan,
)
from tillwatch.llm.personal_data import DETECTORS, Detector, sanitise


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    terms = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    ]
    return 14 <= len(terms) <= 19 and sum(terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redacted(text, spans):
    parts, last_end = [], 0
    for kind, start, end in spans:
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:]


def test_entities_match_reference_regexes_and_edge_case_rows_are_unchanged(spark):
    fragments = [
        *"a@b.c @ . - + ( ) _ é 😀 ﻿ 1 0 255 256 10.0.0.1 99999999999 4111111111111111".split(),
        *[" ", "4111 1111-1111 1111", "+1 (555) 010-0199", "0000000000001.2.3"],
    ]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(fragments, k=n % 14))) for n in range(1500)]
    rows += [(None, "x@y.zz"), (-1, "x@y.zz"), (-1, "x@y.zz"), (-1, "1.2.3.4")]
    expected = [
        (n, (spans := expected_spans(text)), redacted(text, spans)) for n, text in rows
    ]
    unchanged = [
        *EDGE_CASE_ROWS,
        (-2, "7" * 100_000),
        (-3, "1 " * 50_000),
        (-4, "a@" + "b" * 100_000),
    ]
    expected += [(n, [], text) for n, text in unchanged]
    many_emails_row = (-5, "é a@b.cd " * 20_000)
    spans = [("email", 9 * n + 2, 9 * n + 8) for n in range(20_000)]
    expected.append((-5, spans, "é [EMAIL] " * 20_000))

    result_df = sanitise(
        make_documents_df(spark, [*rows, *unchanged, many_emails_row]), min_texts=10_000
    )
    actual = [
        (r.doc_id, [tuple(span)[:3] for span in r.spans], r.text)
        for r in result_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_disclosing_terms_are_generalised_or_removed(spark):
    padding = "filler " * 30
    background = [
        f"please write to the harbour office, {padding} note{n}" for n in range(200)
    ]
    texts = [
        *[
            f"write Hazelton Qxyzzy h@example.org {padding}Hazelton remote{'!' * n}"
            for n in range(3)
        ],
        *["Copied c@example.org"] * 5,
        *[f"zidovudine for HIV{'!' * n}" for n in range(3)],
        "Hazelton, with no entity",
    ]
    rows = list(enumerate(texts + background))
    detectors = [*DETECTORS, Detector("condition", r"\bHIV\b")]
    actual = {
        r.doc_id: r
        for r in sanitise(make_documents_df(spark, rows), detectors).collect()
    }

    assert actual[0].text == f"write ha* [REMOVED] [EMAIL] {padding}ha* remote"
    assert [span.kind for span in actual[0].spans] == ["term", "term", "email", "term"]
    assert actual[3].text == "Copied [EMAIL]"
    assert actual[8].text == "[REMOVED] [REMOVED] [CONDITION]"
    assert actual[11].text == "ha*, with no entity"
    assert all(actual[n].text == text and not actual[n].spans for n, text in rows[12:])

    lenient_row = (
        sanitise(make_documents_df(spark, rows), alpha=1.0).where("doc_id = 0").first()
    )
    assert (
        lenient_row.text == f"write Hazelton [REMOVED] [EMAIL] {padding}Hazelton remote"
    )


def extract_terms(text):
    return [(match[0].lower(), *match.span()) for match in re.finditer(r"\w{3,}", text)]


def disclosing_forms(texts, alpha, reach):
    def get_forms(terms):
        return {form for term, *_ in terms for form in (term, f"{term[:2]}*")}

    form_counts = Counter()
    entity_counts = Counter()
    cooccurrences = defaultdict(list)
    for text in texts:
        forms_by_entity, terms = defaultdict(set), extract_terms(text)
        for _, start, end in expected_spans(text):
            nearby_terms = [
                term for term in terms if start - reach <= term[1] <= end + reach
            ]
            forms_by_entity[text[start:end].lower()] |= get_forms(nearby_terms)
        form_counts.update(get_forms(terms))
        entity_counts.update(forms_by_entity.keys())
        for entity, entity_forms in forms_by_entity.items():
            for form in entity_forms:
                cooccurrences[entity, form].append(text)
    for (entity, form), pair_texts in cooccurrences.items():
        pmi = log(
            len(pair_texts) * len(texts) / (form_counts[form] * entity_counts[entity])
        )
        if (
            len(set(pair_texts)) >= 3
            and pmi >= log(len(texts) / entity_counts[entity]) / alpha
        ):
            yield form


def test_spans_match_mutual_information_reference(spark):
    rng, texts = random.Random(4), []
    names = [f"{'XY'[n % 2]}{'abcdefghi'[n % 9]}name{n}" for n in range(24)]
    for _ in range(900):
        words = [f"word{rng.randrange(30)}" for _ in range(rng.randrange(12))]
        person_id = rng.randrange(len(names))
        if rng.random() < 0.15:
            words += [names[person_id], f"p{person_id}@example.org"]
        elif rng.random() < person_id / 40:
            words.append(names[person_id].upper())
        texts.append(" ".join(rng.sample(words, len(words))))
    rows = [*enumerate(texts), *enumerate(texts[:40])]
    forms = set(disclosing_forms([text for _, text in rows], alpha=1.25, reach=40))

    def reference_spans(text):
        entities = [(*span, "[EMAIL]") for span in expected_spans(text)]
        terms = [
            (
                "term",
                start,
                end,
                "[REMOVED]" if f"{term[:2]}*" in forms else f"{term[:2]}*",
            )
            for term, start, end in extract_terms(text)
            if term in forms
            and not any(a <= start and end <= b for _, a, b, _ in entities)
        ]
        return sorted(entities + terms, key=lambda span: span[1])

    result_rows = sanitise(make_documents_df(spark, rows), reach=40).collect()
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in result_rows]
    assert sorted_rows(actual) == sorted_rows(
        (n, reference_spans(text)) for n, text in rows
    )
    assert 3 < sum(name.lower() in forms for name in names) < 21
    assert any(reference_spans(text) and "@" not in text for text in texts)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
