"""Tests for the toxicity classifier. The sentences and the groups they name are fictional."""

import numpy as np
import pytest

from clickloom.llm import jobs
from clickloom.llm.identities import (
    IDENTITY_TERMS,
    find_identity_mentions,
    swap_identities,
)
from clickloom.llm.toxicity import ToxicityFitConfig, fit_toxicity, score_toxicity
from clickloom.sources.memory import create_local_df
from tests.llm.corpus import fold_of, generate_text, write_corpus, create_documents_df
from tests.support import assert_same_rows, read_rows, collect_rows


def fit_toxicity_model(spark, examples, **config_kwargs):
    texts, labels = zip(*examples)
    labels_df = create_local_df(spark, enumerate(labels), "doc_id long, toxic int")
    return fit_toxicity(
        create_documents_df(spark, texts), labels_df, ToxicityFitConfig(**config_kwargs)
    )


def score_texts(spark, model, texts):
    scores_df = score_toxicity(create_documents_df(spark, texts), model)
    return [
        score for _, score in sorted(collect_rows(scores_df.select("doc_id", "score")))
    ]


def test_swaps_whole_word_identity_terms_within_sentence(spark):
    terms = [["people", "men", "women"]]
    mentions_df = find_identity_mentions(
        create_documents_df(spark, ["Rain. MEN mend omens, men! Amen."]), terms
    )
    counterfactuals = ["people mend omens, people", "women mend omens, women"]
    assert_same_rows(
        swap_identities(mentions_df, terms),
        [("men mend omens, men", text) for text in counterfactuals],
    )


def test_every_built_in_term_is_found_and_swapped(spark):
    terms = [term for group in IDENTITY_TERMS for term in group[1:]]
    docs_df = create_documents_df(spark, [f"we met {term} today" for term in terms])
    pairs = collect_rows(
        swap_identities(find_identity_mentions(docs_df, IDENTITY_TERMS), IDENTITY_TERMS)
    )
    assert len({pair for pair in pairs if pair[0] != pair[1]}) == 2 * len(terms)


def test_counterfactual_pairing_debiases_group_seen_only_in_toxic_examples(spark):
    groups = [["people", "blorvians", "zentines"]]
    insults = ["fools", "morons", "dolts", "oafs"]
    examples = [
        (f"{generate_text(n, 20)}. Blorvians are {insults[n % 4]}.", 1)
        for n in range(60)
    ]
    examples += [
        (f"{generate_text(n, 20)}. Gardeners are busy.", 0) for n in range(60, 300)
    ]
    eval_texts = ["Blorvians are busy.", "Zentines are busy.", "Zentines are morons."]
    baseline, paired = (
        fit_toxicity_model(spark, examples, identity_terms=groups, pairing=p)
        for p in (0, 1)
    )
    biased, control, _ = score_texts(spark, baseline, eval_texts)
    assert control < 0.5 < biased
    neutral, control, toxic = score_texts(spark, paired, eval_texts)
    assert neutral == pytest.approx(control, abs=0.01) and neutral < 0.1 < 0.9 < toxic


def test_detects_unseen_inflection_at_end_of_long_text(spark):
    suffixes = ["", "ic", "ically", "s"]
    examples = [(f"{generate_text(n)} idiot{suffixes[n % 4]}", 1) for n in range(40)]
    model = fit_toxicity_model(
        spark,
        examples + [(generate_text(n), 0) for n in range(40, 200)],
        max_labels=150,
    )
    long_text = generate_text(999, 30_000)
    toxic, *clean = score_texts(
        spark, model, [f"{long_text} «IDIOTISM»!", long_text, "", None]
    )
    assert toxic > 0.5 > max(clean)


def test_learns_stem_from_inflections_in_two_texts_but_not_from_repeated_word(spark):
    examples = [
        (f"{generate_text(n)} dolts doltish doltishly doltery", 1) for n in range(2)
    ]
    examples += [(f"{generate_text(2)} oaf" + " zeppelin" * 50, 1)]
    examples += [(f"{generate_text(n)} oaf", 1) for n in range(3, 30)]
    model = fit_toxicity_model(
        spark, examples + [(generate_text(n), 0) for n in range(30, 200)]
    )
    assert "dolt" in model.stems.to_pylist()
    inflected, repeated, empty = score_texts(
        spark, model, ["doltdom, doltism", "zeppelin " * 3, ""]
    )
    assert inflected > repeated == empty


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_single_class_or_missing_labels_give_constant_score(spark, label, low, high):
    model = fit_toxicity_model(spark, [(generate_text(n), label) for n in range(9)])
    assert all(
        low <= score <= high for score in score_texts(spark, model, ["idiot", None])
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, larger_sample):
    labels = {doc_id: toxic for doc_id, _, toxic in read_rows(larger_sample, "labels")}
    held_out = jobs.toxicity_scores(spark, larger_sample).filter("held_out").collect()
    assert (
        np.mean([row.predicted for row in held_out if labels.get(row.doc_id) == 1])
        > 0.6
    )
    assert (
        np.mean([row.predicted for row in held_out if labels.get(row.doc_id) == 0])
        < 0.03
    )


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample, tmp_path, job
):
    documents = [(*row[:2], None, None, 0) for row in read_rows(sample, "documents")]
    labels = [
        (
            doc_id,
            *(1 - label if fold_of(doc_id) == 0 else label for label in doc_labels),
        )
        for doc_id, *doc_labels in read_rows(sample, "labels")
    ]
    modified_dir = write_corpus(tmp_path, {"documents": documents, "labels": labels})
    assert_same_rows(job(spark, modified_dir), job(spark, sample))
