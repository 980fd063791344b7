"""Train a grammar's insult lexicon and cue weights on labelled documents."""

import heapq
import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.llm.blocks import bounded_sample
from civitally.llm.columns import text_or_empty
from civitally.llm.tasks import Rows, chunked, map_rows
from civitally.llm.toxicity.grammar import (
    STEM_LENGTHS,
    Grammar,
    Matcher,
    as_word,
    distinct_tokens,
    probability,
)
from civitally.llm.toxicity.transducers import INSULT
from civitally.sources.scratch import materialize

# A term is either a whole word or a stem suffixed with this marker.
_STEM_MARKER = "*"
# Strength of a seed weight's prior, as an equivalent number of documents.
_SEED_PSEUDO_COUNT = 0.5
# Standard deviation of the Gaussian prior on cue weights.
_CUE_PRIOR_SCALE = 1.0


def fit_grammar(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    max_labelled: int = 30_000,
    seed: Grammar = Grammar(),
) -> Grammar:
    """Fit the ``seed`` grammar to a sample of at most ``max_labelled`` documents labelled 0 or 1.

    Words and stems that predict toxicity are added as insults, and all insults are weighted by how
    predictive they are. Cue weights are then fitted to the clauses that the grammar matches.

    Other labels and null ids are ignored, and a document with both labels is treated as toxic.
    Exact and near duplicates count once. Returns ``seed`` unchanged if either class is missing.
    """
    sample = _sample_labelled_documents(
        documents, labels, id_column, text_column, label_column, max_labelled
    )
    total_count, toxic_count = sample.agg(F.count("*"), F.count_if("toxic")).first()
    if not 0 < toxic_count < total_count:
        return seed
    return _fit_cues(sample, _fit_insults(sample, seed, toxic_count / total_count))


def _sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    limit: int,
) -> DataFrame:
    binary_labels = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "id", "label"
    )
    binary_labels = binary_labels.where("id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = bounded_sample(
        binary_labels.groupBy("id").agg((F.max("label") == 1).alias("toxic")), limit
    )
    texts = documents.select(id_column, text_or_empty(text_column)).toDF("id", "text")
    labelled = texts.join(F.broadcast(sampled_labels), "id").select("text", "toxic")
    sketched = map_rows(
        labelled, _with_sketch, "sketch array<long>, text string, toxic boolean"
    )
    deduplicated = sketched.groupBy("sketch", "toxic").agg(F.min("text").alias("text"))
    return materialize(deduplicated.select("text", "toxic"))


def _with_sketch(rows: Rows) -> Rows:
    """Prepend a bottom-2 MinHash sketch of word trigrams, which near duplicates usually share."""
    for text, is_toxic in rows:
        words = text.encode().split()
        shingles = set(map(b" ".join, zip(words, words[1:], words[2:]))) or words
        yield heapq.nsmallest(2, map(zlib.crc32, shingles)), text, is_toxic


def _token_to_terms(token: str) -> tuple[str, ...]:
    word = as_word(token)
    if not word.isalpha():
        return ()
    return word, *(
        word[:length] + _STEM_MARKER for length in STEM_LENGTHS if length <= len(word)
    )


def _count_terms(rows: Rows) -> Rows:
    get_terms = lru_cache(maxsize=1 << 16)(_token_to_terms)
    for batch in chunked(rows, 1_000):
        for is_toxic in (False, True):
            doc_counts = Counter()
            for text in (text for text, label in batch if label == is_toxic):
                doc_counts.update(set().union(*map(get_terms, distinct_tokens(text))))
            terms_by_count = defaultdict(list)
            for term, count in doc_counts.items():
                terms_by_count[count].append(term)
            yield from (
                (is_toxic, count, " ".join(terms))
                for count, terms in terms_by_count.items()
            )


def _log_likelihood_ratio(toxic_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's own toxic rate against the overall rate."""
    counts_and_rates = [(F.col("toxic"), toxic_rate), (F.col("clean"), 1 - toxic_rate)]
    total = F.col("toxic") + F.col("clean")
    return sum(
        F.when(n > 0, n * F.log(n / total / rate)).otherwise(0)
        for n, rate in counts_and_rates
    )


def _fit_insults(sample: DataFrame, seed: Grammar, toxic_rate: float) -> Grammar:
    seed_insults = [
        word for word, (symbol, _) in seed.words.items() if symbol == INSULT
    ]
    term_counts = materialize(
        map_rows(sample, _count_terms, "is_toxic boolean, documents long, terms string")
        .withColumn("term", F.explode(F.split("terms", " ")))
        .groupBy("term")
        .agg(
            F.expr("sum(if(is_toxic, documents, 0)) AS toxic"),
            F.expr("sum(if(is_toxic, 0, documents)) AS clean"),
        )
        .where((F.col("toxic") > 1) | F.col("term").isin(seed_insults))
    )
    clause_bias = seed.cues["clause"]

    def estimate_weight(
        toxic_count: float, clean_count: float, prior_weight: float = 0.0
    ) -> float:
        prior = _SEED_PSEUDO_COUNT * probability(prior_weight + clause_bias)
        return max(
            0.0,
            math.log((toxic_count + prior) / (clean_count + _SEED_PSEUDO_COUNT - prior))
            - clause_bias,
        )

    words, stems = dict(seed.words), dict(seed.stems)
    for word, toxic_count, clean_count in term_counts.where(
        F.col("term").isin(seed_insults)
    ).collect():
        words[word] = INSULT, estimate_weight(toxic_count, clean_count, words[word][1])

    # Multiple-testing correction: among n terms, chance alone rarely gives a score above log(n).
    significant = term_counts.where(F.col("toxic") > F.col("clean")).where(
        _log_likelihood_ratio(toxic_rate)
        > math.log1p(term_counts.where("toxic > clean").count())
    )
    ranked = significant.orderBy(
        -_log_likelihood_ratio(toxic_rate),
        F.endswith("term", F.lit(_STEM_MARKER)),
        "term",
    )
    clean_counts = {term: clean_count for term, _, clean_count in ranked.collect()}
    trusted = {word for word in seed_insults if words[word][1] + clause_bias > 0}
    for term, toxic_count in _select_explanatory_terms(
        clean_counts, _collect_candidate_words(sample, clean_counts, trusted), trusted
    ):
        if term.endswith(_STEM_MARKER):
            stems[term.removesuffix(_STEM_MARKER)] = estimate_weight(
                toxic_count, clean_counts[term]
            )
        else:
            words.setdefault(
                term, (INSULT, estimate_weight(toxic_count, clean_counts[term]))
            )
    return replace(seed, words=words, stems=stems)


def _collect_candidate_words(
    sample: DataFrame, *term_sets: Iterable[str]
) -> list[list[str]]:
    """Collect the words that match any of the terms, for each toxic document in the sample."""
    terms = frozenset().union(*term_sets)

    def find_matching_words(rows: Rows) -> Rows:
        for text, _ in rows:
            words = set(map(as_word, distinct_tokens(text)))
            yield (
                sorted(
                    word
                    for word in words
                    if not terms.isdisjoint(_token_to_terms(word))
                ),
            )

    matches = map_rows(
        sample.where("toxic"), find_matching_words, "words array<string>"
    )
    return sorted(words for (words,) in matches.collect())


def _select_explanatory_terms(
    clean_counts: Mapping[str, int], documents: list[list[str]], trusted_words: set[str]
) -> Iterable[tuple[str, int]]:
    """Greedily select terms, in order, that cover toxic documents poorly explained by earlier ones.

    This rejects words that only co-occur with insults, and stems that are too short.
    """
    occurrences = defaultdict(list)
    for doc_index, words in enumerate(documents):
        for word in words:
            for term in _token_to_terms(word):
                occurrences[term].append((doc_index, word))
    covered_words = set(trusted_words)
    doc_weights = np.array(
        [0.5 ** len(covered_words.intersection(words)) for words in documents]
    )
    for term, clean_count in clean_counts.items():
        new_matches = [
            occurrence
            for occurrence in occurrences[term]
            if occurrence[1] not in covered_words
        ]
        matched_docs = list({doc_index for doc_index, _ in new_matches})
        if len(matched_docs) > clean_count and doc_weights[matched_docs].sum() > 1:
            covered_words.update(word for _, word in new_matches)
            np.multiply.at(
                doc_weights, [doc_index for doc_index, _ in new_matches], 0.5
            )
            yield term, len(matched_docs)


def _fit_cues(sample: DataFrame, grammar: Grammar) -> Grammar:
    """Fit cue weights, background and gain by MAP estimation, with current values as the prior."""
    cue_names = list(grammar.cues)

    def extract_features(rows: Rows) -> Rows:
        matcher = Matcher(grammar)
        for text, is_toxic in rows:
            clauses = matcher.clauses(text)
            yield is_toxic, sorted(
                [clause.weight, *map(clause.cues.count, cue_names)]
                for clause in clauses
            )

    features = map_rows(
        sample, extract_features, "toxic boolean, clauses array<array<double>>"
    )
    patterns = sorted(features.groupBy("toxic", "clauses").count().collect())
    labels, doc_counts = (
        np.array([pattern[column] for pattern in patterns]) for column in (0, 2)
    )
    sizes = np.array([len(pattern.clauses) for pattern in patterns])
    clauses = np.array([clause for pattern in patterns for clause in pattern.clauses])
    clauses, pattern_ids = clauses.reshape(-1, len(cue_names) + 1), np.repeat(
        np.arange(len(sizes)), sizes
    )

    params = prior = np.array(
        [grammar.background, grammar.gain, *grammar.cues.values()]
    )
    # Sign gradient ascent with a decaying step size works for any sample size.
    for step_size in 0.1 * 0.99 ** np.arange(600):
        background, gain, *weights = params
        log_odds = clauses[:, 0] + clauses[:, 1:] @ weights
        surprisal = np.bincount(pattern_ids, np.logaddexp(0, log_odds), len(sizes))
        residuals = doc_counts * (labels - probability(background + gain * surprisal))
        cue_gradient = (
            gain * residuals[pattern_ids] * probability(log_odds) @ clauses[:, 1:]
        )
        gradient = np.array([residuals.sum(), residuals @ surprisal, *cue_gradient])
        params = params + step_size * np.sign(
            gradient - (params - prior) / _CUE_PRIOR_SCALE**2
        )
    background, gain, *weights = params.tolist()
    return replace(
        grammar, cues=dict(zip(cue_names, weights)), background=background, gain=gain
    )
