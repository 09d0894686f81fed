"""Test benchmark leak detection on synthetic questions and against a naive n-gram search."""

import re

import pytest

from clickloom.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    find_leaks,
)
from clickloom.llm.jobs import benchmark_contamination
from clickloom.llm.templates import with_template
from tests.llm.corpus import generate_text, create_documents_df
from tests.support import assert_same_rows, read_rows, collect_rows

QUESTION_TEMPLATE = (
    "{} walks {} {} to meet {} and then {} runs {} {} back home with {} at dusk."
)
ITEM = QUESTION_TEMPLATE.format("Mia", 3, "miles", "Omar", "Mia", 2, "miles", "Omar")
SHORT_ITEM = "why is the night sky dark?"
LONG_ITEM = generate_text(7, 40).split()

# Maps each text to its expected (contaminated, reparameterised) flags.
CASES = {
    ITEM: (True, False),
    ITEM.upper().replace(" ", " ,\n"): (True, False),
    ITEM.title(): (True, False),
    QUESTION_TEMPLATE.format(
        "Zoë", "1,200.5", "km", "Li", "Zoë", "seven", "km", "Li"
    ): (True, True),
    QUESTION_TEMPLATE.format("Al", 1, "yard", "Bo", "Al", 1, "yards", "Bo"): (
        True,
        True,
    ),
    QUESTION_TEMPLATE.format("Al", 5, "km", "Bo", "Cy", 6, "km", "Bo"): (False, False),
    QUESTION_TEMPLATE.format("Al", 5, "km", "Al", "Al", 6, "km", "Al"): (False, False),
    QUESTION_TEMPLATE.format("Al", 5, "km", "Bo", "Al", 6, "kg", "Bo"): (False, False),
    QUESTION_TEMPLATE.format(1, "Al", "Bo", 2, 3, "km", "Cy", "kg"): (False, False),
    SHORT_ITEM: (True, False),
    "why is the night sky": (False, False),
    "too short": (False, False),
    " ".join(LONG_ITEM[9:22]): (True, False),
    " ".join(LONG_ITEM[9:21]): (False, False),
    " ".join([*LONG_ITEM[:9], "an", "edit", *LONG_ITEM[10:19]]): (True, False),
    " ".join([*LONG_ITEM[:9], generate_text(8), *LONG_ITEM[10:19]]): (False, False),
    " ".join(map(str, range(20))): (True, False),
    " ".join(map(str, range(50, 70))): (False, False),
}


def benchmark(spark):
    items = [
        ITEM,
        SHORT_ITEM,
        " ".join(LONG_ITEM),
        "too short",
        " ".join(map(str, range(20))),
    ]
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_numbers_names_and_units_become_typed_placeholders(spark):
    row = with_template(
        create_documents_df(spark, ["If Élise pays $1,250.50 for 3kg, two 苹果?"])
    ).first()
    assert (
        " ".join(row.template)
        == "if <name> pays <number> for <number> <unit> <number> 苹 果"
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_flags_only_copies_and_consistent_variants(request, session):
    spark = request.getfixturevalue(session)
    docs = create_documents_df(
        spark, [f"{generate_text(1)} {text} {generate_text(2)}" for text in CASES]
    )
    report = contamination_report(docs, benchmark(spark))
    flags = report.select("doc_id", "contaminated", "reparameterised")
    actual = [row[1:] for row in sorted(collect_rows(flags))]
    assert dict(zip(CASES, actual)) == CASES


def test_locates_leak_at_end_of_long_document(spark):
    docs = create_documents_df(
        spark, [f"{SHORT_ITEM} {generate_text(1, 100_000)} {ITEM}"]
    )
    leaks = find_leaks(docs.union(docs), benchmark(spark))
    spans = leaks.select("first_token", "end_token", "matched_tokens", "item_ids")
    assert_same_rows(spans, [(0, 6, 6, [1]), (100_006, 100_025, 19, [0])])


def test_reports_all_items_with_shared_instruction_prefix(spark):
    unique_words = (generate_text(seed, 5).replace(" ", "") for seed in range(300))
    items = [generate_text(0, 10) + f" {word}" * 4 for word in unique_words]
    items_df = create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    report = contamination_report(
        create_documents_df(spark, [items[200], generate_text(0, 10)]), items_df
    )
    matches = report.select("doc_id", "matched_tokens", "item_ids")
    assert_same_rows(matches, [(0, 14, list(range(300))), (1, 0, [])])


def find_matched_item_ids(spark, texts, items):
    items_df = create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    report = contamination_report(create_documents_df(spark, texts), items_df)
    return [
        item_ids
        for _, item_ids in sorted(collect_rows(report.select("doc_id", "item_ids")))
    ]


def test_reports_duplicate_and_nested_items(spark):
    full_item = " ".join(LONG_ITEM)
    nested_item = " ".join(LONG_ITEM[20:35])
    texts = [full_item, " ".join(LONG_ITEM[:15])]
    assert find_matched_item_ids(spark, texts, [full_item, full_item, nested_item]) == [
        [0, 1, 2],
        [0, 1],
    ]


def test_checks_placeholders_per_item_for_shared_template(spark):
    def build_question(first, second, third, fourth):
        return QUESTION_TEMPLATE.format(first, 5, "km", second, third, 6, "km", fourth)

    items = [
        ITEM,
        QUESTION_TEMPLATE.format("Mia", 3, "miles", "Omar", "Omar", 2, "miles", "Mia"),
    ]
    texts = [
        build_question(*names.split())
        for names in ("Al Bo Al Bo", "Al Bo Bo Al", "Al Al Al Al")
    ]
    assert find_matched_item_ids(spark, texts, items) == [[0], [1], []]


def test_matches_mostly_numeric_question_with_all_numbers_changed(spark):
    items = [
        "Find the mean of 3, 7, 8, 12, 15, 21, 30, 41, 52",
        "What is 12 + 7 * 3 - 4 / 2?",
    ]
    numbers = "4, 6, 9, 11, 16, 22, 31, 40, 53"
    cases = {
        f"Find the mean of {numbers}": [0],
        f"Find the mode of {numbers}, {numbers}": [],
        f"Find the mean of 4, 6, 9, 11, 16 and not of {numbers}": [],
        items[1]: [1],
    }
    assert dict(zip(cases, find_matched_item_ids(spark, list(cases), items))) == cases


def test_job_flags_documents_with_13_gram_overlap(spark, larger_sample):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    item_ngrams = set().union(
        *(extract_ngrams(text) for _, text in read_rows(larger_sample, "benchmark"))
    )
    docs = read_rows(larger_sample, "documents")
    expected = [
        (doc_id, bool(extract_ngrams(text) & item_ngrams)) for doc_id, text, *_ in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    report = benchmark_contamination(spark, larger_sample)
    assert_same_rows(report.select("doc_id", "contaminated"), expected)


def test_rejects_window_longer_than_minimum_leak():
    with pytest.raises(ValueError, match="window"):
        OverlapConfig(window=20)
