"""Tests for language identification, which relies on markup and the URL when the text is inconclusive."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from spendtrace.llm.language import identify_languages, train_profiles
from spendtrace.llm.markup import extract_declared_language, extract_visible_text
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows, to_tuples

# Synthetic languages that differ only in their alphabets. The URLs below are also synthetic.
ALPHABETS = {"en": "aeinrsthwy", "de": "aeinrstzüß", "fr": "aeinrstéçq"}
PAGE_SCHEMA = "doc_id string, text string, declared string, url string"


def generate_language_text(language, seed, n_words=30):
    return generate_text(n_words, (language, seed), ALPHABETS[language])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_language_text(language, seed), language)
        for language in ALPHABETS
        for seed in range(100)
    ]
    edge_case_rows = [
        (None, "en"),
        ("unlabelled", None),
        ("blank label", ""),
        (generate_language_text("de", 0), "DE"),
    ]
    return train_profiles(
        spark.createDataFrame(
            rows + edge_case_rows, "text string, lang string"
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def found(spark, profiles):
    def generate_site_pages(host, language, n_pages, declared=None):
        return [
            (
                host,
                generate_language_text(language, (host, page)),
                declared,
                f"https://{host}/{page}",
            )
            for page in range(n_pages)
        ]

    pages = [
        *generate_site_pages("big.example.com", "en", 200),
        *generate_site_pages("a.maison.example", "fr", 60),
        *generate_site_pages("haus.test", "de", 60, declared="en"),
        ("by host", "", None, "http://user@A.MAISON.example:8080/x"),
        ("by domain", None, None, "https://new.maison.example/"),
        ("by learned suffix", "", None, "https://other.test/"),
        ("by known suffix", " ", None, "https://example.de"),
        ("by declaration", "", "FR-ca", None),
        ("by nothing", None, "xx", "not an address"),
        (
            "against all else",
            generate_language_text("de", 1),
            "fr",
            "https://a.maison.example/",
        ),
        ("despite a false declaration", "", "en", "https://haus.test/"),
        (
            "by its long end",
            generate_language_text("en", 1, 1000)
            + generate_language_text("fr", 1, 100_000),
            None,
            None,
        ),
        *[(None, text, None, "//localhost") for text in EDGE_CASE_TEXTS * 2],
    ]
    rows = identify_languages(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA), "host"),
        profiles,
    ).collect()
    assert len(rows) == len(pages) and all(1 / 3 <= row.confidence <= 1 for row in rows)
    return rows


@pytest.mark.parametrize(
    "page, text_language, language",
    [
        ("big.example.com", "en", "en"),
        ("a.maison.example", "fr", "fr"),
        ("haus.test", "de", "de"),
        ("by host", None, "fr"),
        ("by domain", None, "fr"),
        ("by learned suffix", None, "de"),
        ("by known suffix", None, "de"),
        ("by declaration", None, "fr"),
        ("by nothing", None, "en"),
        ("against all else", "de", "de"),
        ("despite a false declaration", None, "de"),
        ("by its long end", "fr", "fr"),
    ],
)
def test_combines_text_url_and_declared_language_signals(
    found, page, text_language, language
):
    assert {
        (row.text_language, row.language) for row in found if row.doc_id == page
    } == {(text_language, language)}


def test_empty_inputs(spark, profiles):
    assert (
        identify_languages(spark.createDataFrame([], PAGE_SCHEMA), profiles).collect()
        == []
    )
    empty_profiles = train_profiles(
        spark.createDataFrame([], "text string, lang string")
    )
    page_df = spark.createDataFrame([("1", "a", "en", None)], PAGE_SCHEMA)
    assert identify_languages(page_df, empty_profiles).first().language == "und"


def test_confidence_is_posterior_given_suffix_domain_host_and_declared_language(
    spark, profiles
):
    rng = random.Random(1)
    languages = profiles.languages
    sites = [
        (rng.choice(["de", "test"]), rng.choice("ab"), rng.choice("xy"), page)
        for page in range(60)
    ]
    texts = [
        generate_text(1, page, ALPHABETS[rng.choice(languages)])[:2]
        for page in range(60)
    ]
    declared_tags = [rng.choice([None, *languages]) for _ in sites]
    likelihoods = np.exp(profiles.evidence(pa.array(texts)).to_pylist())
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def estimate_smoothed_distribution(page_mask, prior):
        weights = text_probs[page_mask].sum(axis=0) + 10 * prior
        return weights / weights.sum()

    def build_biased_prior(language, weight):
        return weight * (np.array(languages) == language) + (1 - weight) * global_prior

    global_prior = estimate_smoothed_distribution(
        [True] * len(sites), 1 / len(languages)
    )
    expected = []
    for site, likelihood, tag in zip(sites, likelihoods, declared_tags):
        prior = build_biased_prior("de", 0.7) if site[0] == "de" else global_prior
        for level in (1, 2, 3):
            prior = estimate_smoothed_distribution(
                [
                    other[:level] == site[:level] and other[level] != site[level]
                    for other in sites
                ],
                prior,
            )
        lift = (
            estimate_smoothed_distribution(
                [other == tag for other in declared_tags], build_biased_prior(tag, 0.9)
            )
            / global_prior
            if tag
            else 1
        )
        posterior = likelihood * prior * lift
        expected.append(
            (
                str(site[3]),
                languages[posterior.argmax()],
                posterior.max() / posterior.sum(),
            )
        )

    urls = (f"https://{host}.{domain}.{suffix}/" for suffix, domain, host, _ in sites)
    pages_df = spark.createDataFrame(
        zip(map(str, range(60)), texts, declared_tags, urls), PAGE_SCHEMA
    ).coalesce(2)
    assert_rows(
        identify_languages(pages_df, profiles).select(
            "doc_id", "language", "confidence"
        ),
        expected,
    )


def test_extracts_text_and_declared_language_from_malformed_html(spark):
    pages = [
        """<HTML class=a LANG='de-AT'><script>x="</p>"</script><!-- <p>no --><nav>Menu</nav><p>one&nbsp;two<br>3""",
        '<html lang=""><meta content="fr" http-equiv="Content-Language">a < b<style>never closed',
        "<" * 100_000,
        None,
        "<nav-bar>Home</nav-bar><style/>one<div><aside>two</div>three<aside id=a>Advert</ASIDE >four",
        "<nav>x" * 50_000,
        f"<footer>{'<a>link</a>' * 50_000}</footer>end",
    ]
    extracted_df = spark.createDataFrame(zip(pages), "html string").select(
        extract_visible_text("html"), extract_declared_language("html")
    )
    assert [(text and text.split(), tag) for text, tag in to_tuples(extracted_df)] == [
        (["one", "two", "3"], "de-AT"),
        (["a", "<", "b", "never", "closed"], "fr"),
        ([pages[2]], None),
        (None, None),
        (["Home", "one", "two", "three", "four"], None),
        (["x"] * 50_000, None),
        (["end"], None),
    ]
