"""Test rule-based PII detection against reference regexes, and pattern bootstrapping. All identifiers are synthetic."""

import hashlib
import re
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    read_sample_documents,
)
from tests.support import assert_rows
from touchline.llm import queries
from touchline.llm.identifiers import KINDS, find_candidate_spans, find_rule_based_spans
from touchline.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(number):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+-_ (é1",
                "@b.c",
                "1.2.3.4",
                "0256",
                "4111111111111111",
                "+4 555 01234",
            ]
        )
    )
)
def test_rule_based_spans_match_reference_regexes(parts):
    assert list(find_rule_based_spans("".join(parts))) == reference_pii_spans(
        "".join(parts)
    )


def test_long_words_and_numbers_are_scanned_in_linear_time():
    assert (
        list(
            find_rule_based_spans(
                "a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1 " + "@a" * 100_000
            )
        )
        == []
    )
    assert (
        len(
            list(
                find_candidate_spans(
                    "1 " * 200_000 + "!" * 200_000 + "1) 2" + "!" * 200_000 + "x"
                )
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    ("text", "tokens"),
    [
        ("Call 020 7946 0958. 12 others did.", ["020 7946 0958"]),
        ("(555) 010-9999, or (555) alone", ["(555) 010-9999"]),
        ("To XX89 3704 0044 0532 01 3rd time", ["XX89 3704 0044 0532 01"]),
        ("ZK-00017 10.0.0.1 1234 5678\n90", ["ZK-00017", "1234 5678"]),
        ("In 1984, 12 of 345", []),
    ],
)
def test_digit_groups_form_single_candidate(text, tokens):
    assert [
        text[start:end]
        for start, end in find_candidate_spans(text, find_rule_based_spans(text))
    ] == tokens


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a@.!-  ()1", "@b.c", "1.2.3.4", "0256", "+4 555 01234"])
    ).map("".join)
)
def test_candidates_do_not_overlap_seeds_or_each_other(text):
    seeds = list(find_rule_based_spans(text))
    candidates = list(find_candidate_spans(text, seeds))
    assert all(first[1] <= second[0] for first, second in pairwise(candidates))
    assert all(
        end <= seed[0] or seed[1] <= start
        for start, end in candidates
        for seed in seeds
    )


def make_context_corpus():
    seed_texts = [
        f"Write to us. Customer contact: user{number}@example.com"
        for number in range(300)
    ]
    first_iteration = [f"Customer contact: ZK-{number:05d}" for number in range(30)]
    second_iteration = [f"The badge number ZK-{number:05d}" for number in range(30)] + [
        "The badge number QQ-77777"
    ]
    unrelated_context = ["Lost and found\nZK-00003\nask at the desk"]
    negatives = [f"Fixed in release 2024.{number}.x" for number in range(30)] + [
        "Fixed in release 10.0.0.1"
    ] * 300
    return list(
        enumerate(
            [
                *seed_texts,
                *first_iteration,
                *second_iteration,
                *unrelated_context,
                *negatives,
            ]
        )
    )


def get_discovered_identifiers(spark, bootstrap_config):
    texts = dict(make_context_corpus())
    rows = find_personal_data(
        documents(spark, texts.items()), bootstrap_config
    ).collect()
    spans = [
        (row.doc_id, span)
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    ]
    return {
        texts[doc_id]: texts[doc_id][span.start : span.end] for doc_id, span in spans
    }


def test_bootstrapping_discovers_identifiers_iteratively(spark):
    expected = {
        text: match[0]
        for _, text in make_context_corpus()
        if (match := re.search(r"ZK-\d+", text))
    }
    assert get_discovered_identifiers(spark, BootstrapConfig(iterations=1)) == expected
    assert get_discovered_identifiers(spark, BootstrapConfig()) == expected | {
        "The badge number QQ-77777": "QQ-77777"
    }


def test_rule_based_and_user_supplied_seeds_discover_new_identifiers(spark):
    redactions = {
        f"Ring me on +44 20 7946 {number:04d}": "Ring me on <PHONE>"
        for number in range(30)
    }
    redactions |= dict.fromkeys(
        ["Ring me on 020 7946 0958", "Ring me on (555) 010-9999"],
        "Ring me on <IDENTIFIER>",
    )
    redactions |= {
        f"Patient file PF{number:05d} is open": "Patient file <IDENTIFIER> is open"
        for number in range(33)
    }
    redactions |= {
        text: text for text in ["Sold 1 000 000 copies", "Order PX00031 is late"]
    }
    seed_values = [
        None,
        "PF00000",
        "absent-1",
        *(f"PF{number:05d}" for number in range(30)),
    ]
    seeds_df = documents(spark, enumerate(seed_values), text="instance")
    result = redact_personal_data(
        documents(spark, enumerate(redactions)), seeds=seeds_df
    )
    assert_rows(result.select("doc_id", "text"), enumerate(redactions.values()))


def test_redaction_changes_only_pii_spans_in_edge_case_rows(spark, as_if_huge):
    redactions = {
        "🙂 a.b@example.org, +1 (555) 010-9999.": "🙂 <EMAIL>, <PHONE>.",
        "10.0.0.1@example.org pays with 4111-1111-1111-1111": "<EMAIL> pays with <CARD>",
    }
    rows = [*make_edge_case_documents(), (1, "1.2.3.456 and 4111 1111 1111 1112")]
    rows += [(doc_id, text) for doc_id in (1, 1, None) for text in redactions]
    docs = documents(spark, rows)
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert_rows(
        redacted_df,
        [
            (doc_id, redactions.get(text, text), *["mine"] * len(CONFLICTING_COLUMNS))
            for doc_id, text in rows
        ],
    )


def test_handles_empty_input(spark):
    assert_rows(find_personal_data(documents(spark, [])), [])


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    def compute_expected_fields(text):
        spans = sorted(reference_pii_spans(text), key=lambda span: span[0])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in KINDS]
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        (doc_id, *compute_expected_fields(text))
        for doc_id, text in read_sample_documents(sample_dir)
    ]
    assert_rows(queries.personal_data_spans(spark, sample_dir), expected)
