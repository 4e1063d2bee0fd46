"""Language identification that combines a page's text, declared language and URL using Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The first factor comes from character n-grams of labelled texts. The other two are estimated from the input pages,
each of which contributes its text-only prediction as a soft vote. Votes grouped by declared language measure how
reliable each declaration is. Votes grouped by host, domain and top-level domain (TLD) give a hierarchical prior in
which each level is smoothed towards its parent, so a small host backs off to its domain and a new domain to its TLD.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    size,
    substring_index,
    transform,
    when,
    zip_with,
)

from spendtrace.llm.batches import (
    to_list_array,
    get_offsets,
    apply_chunked,
    broadcast_model,
)
from spendtrace.llm.counting import count_hash_bins
from spendtrace.llm.frames import materialize_compact, null_to_empty
from spendtrace.llm.ngrams import to_normalized_code_points, hash_ngrams
from spendtrace.operators.joins import lookup_join

NGRAM_LENGTHS = (2, 3, 4)
HASH_BITS = 16
MAX_LANGUAGES = 256
UNDETERMINED_LANGUAGE = "und"
# Smoothing pseudo-count: the weight, in pages, of a parent level in the estimate for its child.
PRIOR_PAGES = 10
# Prior probabilities that a declared language and a country-code TLD indicate the correct language.
DECLARED_LANGUAGE_RELIABILITY = 0.9
SUFFIX_RELIABILITY = 0.7
# Country-code TLDs of countries with one dominant language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}
_NUM_HASH_BINS = 2**HASH_BITS + 1
_HOST_HIERARCHY = ("suffix", "domain", "host")


@dataclass
class LanguageProfiles:
    """Per-language log probabilities of hashed character n-grams."""

    languages: list[str]
    log_probabilities: np.ndarray

    def evidence(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's log likelihood under each language, or zeros for an empty text.

        Overlapping n-grams are highly correlated, so the sum is divided by the number of n-grams covering a character.
        """
        code_points, offsets = to_normalized_code_points(texts)
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        for bins in hash_ngrams(code_points, offsets, NGRAM_LENGTHS, HASH_BITS):
            for language_idx, profile in enumerate(self.log_probabilities):
                log_likelihoods[:, language_idx] += np.add.reduceat(
                    profile.take(bins), offsets[:-1], dtype=np.float64
                )
        log_likelihoods[np.diff(get_offsets(texts)) == 0] = 0
        return to_list_array(
            np.arange(len(texts) + 1) * len(self.languages),
            log_likelihoods.ravel() / sum(NGRAM_LENGTHS),
        )


def train_profiles(
    labelled_docs: DataFrame, *, text_column: str = "text", label_column: str = "lang"
) -> LanguageProfiles:
    """Train n-gram profiles on the labelled texts. With no labels, the only language is `UNDETERMINED_LANGUAGE`."""
    examples = labelled_docs.select(
        null_to_empty(text_column), lower(label_column)
    ).toDF("text", "language")
    examples = examples.filter("language <> ''")
    languages = sorted(
        name
        for (name,) in examples.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageProfiles(
            [UNDETERMINED_LANGUAGE], np.zeros((1, _NUM_HASH_BINS), np.float32)
        )

    def hash_ngrams_by_language(chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        code_points, offsets = to_normalized_code_points(chunk["text"])
        bin_offsets = np.repeat(
            chunk["number"].to_numpy() * _NUM_HASH_BINS, np.diff(offsets)
        )
        return (
            bin_offsets + bins
            for bins in hash_ngrams(code_points, offsets, NGRAM_LENGTHS, HASH_BITS)
        )

    indexed = examples.select(
        "text", (_language_index(col("language"), languages) - 1).alias("number")
    )
    counts = count_hash_bins(
        indexed, hash_ngrams_by_language, len(languages) * _NUM_HASH_BINS
    ).reshape(-1, _NUM_HASH_BINS)[:, :-1]
    # Reserve the same probability mass for unseen n-grams in every language, regardless of its training set size.
    probabilities = (
        0.99 * counts / counts.sum(axis=1, keepdims=True).clip(1)
        + 0.01 / counts.shape[1]
    )
    return LanguageProfiles(
        languages, np.pad(np.log(probabilities), ((0, 0), (0, 1))).astype(np.float32)
    )


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    *,
    id_column: str = "doc_id",
    text: Column | str = "text",
    declared: Column | str = "declared",
    url: Column | str = "url",
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """`(id_column, host, declared, text_language, language, confidence)` for every row; other columns are ignored.

    `confidence` is the posterior probability of `language`, and `text_language` what the text alone suggests.
    Evidence that is null, empty or unknown is left out: a row without text casts no vote and has a null
    `text_language`, and a row without anything gets the corpus's commonest language. Ties go to the first language
    by name. Repeated rows each vote, and no row's vote counts towards its own host prior. A text of any length is
    read whole, and an empty table gives an empty result.
    """
    languages = profiles.languages
    pages = materialize_compact(
        _extract_page_signals(df.select(id_column, text, declared, url), profiles),
        "language-votes",
    )
    global_prior, lifts = _estimate_declaration_lifts(pages, languages)
    host_priors = _compute_host_priors(pages, global_prior, languages, suffix_languages)
    prior = coalesce(
        _leave_one_out_prior("host_votes", "votes", "prior"), lit(global_prior.tolist())
    )
    lift = get(lit(lifts.tolist()), _language_index(col("declared"), languages))
    log_prior = zip_with(
        prior, lift, lambda host_prior, declared_lift: log(host_prior * declared_lift)
    )
    scored = lookup_join(pages, host_priors, ["host"]).withColumn(
        "fused", zip_with("evidence", log_prior, lambda a, b: a + b)
    )
    return _with_softmax(scored, "fused", "posterior").select(
        col("id").alias(id_column),
        "host",
        "declared",
        when(col("has_text"), _most_likely_language("evidence", languages)).alias(
            "text_language"
        ),
        _most_likely_language("posterior", languages).alias("language"),
        array_max("posterior").alias("confidence"),
    )


def _extract_page_signals(df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Extract the host, declared language, text log likelihoods and votes from each `(id, text, declared, url)` row."""
    broadcast_profiles = broadcast_model(df.sparkSession, profiles)
    text = btrim(null_to_empty("text"), lit(" \t\r\n"))
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    signals = df.toDF("id", "text", "declared", "url").select(
        "id",
        nullif(btrim(host, lit(".")), lit("")).alias("host"),
        regexp_substr(lower("declared"), lit("[a-z]+")).alias("declared"),
        (text != "").alias("has_text"),
        apply_chunked(
            lambda texts: broadcast_profiles.value.evidence(texts),
            "array<double>",
            text,
        ).alias("evidence"),
    )
    votes = transform("votes", lambda vote: vote * col("has_text").cast("int"))
    return _with_softmax(signals, "evidence", "votes").withColumn("votes", votes)


def _estimate_declaration_lifts(
    pages: DataFrame, languages: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus-wide language prior and each declaration's lift over it. Row 0 is for no known declaration."""
    num_languages = len(languages)
    votes = np.zeros((num_languages + 1, num_languages))
    for declared_idx, total in (
        pages.groupBy(_language_index(col("declared"), languages))
        .agg(_sum_elementwise("votes", num_languages))
        .collect()
    ):
        votes[declared_idx] = total
    global_prior = (votes.sum(axis=0) + PRIOR_PAGES / num_languages) / (
        votes.sum() + PRIOR_PAGES
    )
    smoothed_votes = votes[1:] + PRIOR_PAGES * (
        DECLARED_LANGUAGE_RELIABILITY * np.eye(num_languages)
        + (1 - DECLARED_LANGUAGE_RELIABILITY) * global_prior
    )
    return global_prior, np.vstack(
        [
            np.ones(num_languages),
            smoothed_votes / smoothed_votes.sum(axis=1, keepdims=True) / global_prior,
        ]
    )


def _compute_host_priors(
    pages: DataFrame,
    global_prior: np.ndarray,
    languages: Sequence[str],
    suffix_languages: Mapping[str, str],
) -> DataFrame:
    """Return `(host, host_votes, prior)`, estimating the prior from the other hosts in the same domain and TLD."""
    num_languages = len(languages)
    domain = regexp_extract(
        "host",
        r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$",
        1,
    )
    hosts = (
        pages.dropna(subset="host")
        .groupBy("host")
        .agg(_sum_elementwise("votes", num_languages).alias("host_votes"))
    )
    level_votes = hosts = hosts.withColumns(
        {"domain": domain, "suffix": substring_index("host", ".", -1)}
    )
    for level, keys in {"domain": ["suffix", "domain"], "suffix": ["suffix"]}.items():
        level_votes = lookup_join(
            level_votes,
            hosts.groupBy(keys).agg(
                _sum_elementwise("host_votes", num_languages).alias(f"{level}_votes")
            ),
            keys,
        )

    prior = lit(global_prior.tolist())
    for language_idx, language in enumerate(languages):
        if suffixes := [
            suffix
            for suffix, main_language in suffix_languages.items()
            if main_language == language
        ]:
            suffix_prior = (
                SUFFIX_RELIABILITY * np.eye(num_languages)[language_idx]
                + (1 - SUFFIX_RELIABILITY) * global_prior
            )
            prior = when(
                col("suffix").isin(suffixes), lit(suffix_prior.tolist())
            ).otherwise(prior)
    for parent, child in zip(_HOST_HIERARCHY, _HOST_HIERARCHY[1:]):
        prior = _leave_one_out_prior(f"{parent}_votes", f"{child}_votes", prior)
    return level_votes.select("host", "host_votes", prior.alias("prior"))


def _leave_one_out_prior(
    group_votes: str, member_votes: str, prior: Column | str
) -> Column:
    """Return a group's language distribution without one member, smoothed towards `prior` with weight `PRIOR_PAGES`."""
    other_votes = zip_with(
        group_votes,
        member_votes,
        lambda total, member: greatest(total - member, lit(0.0)),
    )
    total_weight = aggregate(
        other_votes, lit(float(PRIOR_PAGES)), lambda acc, votes: acc + votes
    )
    weights = zip_with(
        other_votes, prior, lambda votes, probability: votes + PRIOR_PAGES * probability
    )
    return zip_with(
        weights,
        array_repeat(total_weight, size(group_votes)),
        lambda weight, total: weight / total,
    )


def _with_softmax(df: DataFrame, logits_column: str, output_column: str) -> DataFrame:
    result = df.withColumn("peak", array_max(logits_column))
    result = result.withColumn(
        output_column, transform(logits_column, lambda logit: exp(logit - col("peak")))
    )
    result = result.withColumn(
        "mass", aggregate(output_column, lit(0.0), lambda acc, weight: acc + weight)
    )
    return result.withColumn(
        output_column, transform(output_column, lambda weight: weight / col("mass"))
    ).drop("peak", "mass")


def _sum_elementwise(array_column: str, length: int) -> Column:
    return array(*(F.sum(col(array_column)[i]) for i in range(length)))


def _language_index(language: Column, languages: Sequence[str]) -> Column:
    """Return the 1-based index of the language, or 0 if it is null or unknown."""
    return coalesce(array_position(lit(list(languages)), language), lit(0)).cast("int")


def _most_likely_language(scores_column: str, languages: Sequence[str]) -> Column:
    return element_at(
        lit(list(languages)),
        array_position(scores_column, array_max(scores_column)).cast("int"),
    )
