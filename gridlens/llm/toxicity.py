"""Toxicity scoring for deobfuscated documents.

The model is a logistic regression on the term frequencies and length of the deobfuscated text.
Terms are words and the stems of longer words, so the model generalizes across forms of the same insult.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    concat,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    log1p,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from gridlens.llm.batches import limit_arrow_batch_size
from gridlens.llm.deobfuscation import fit_character_model, deobfuscate_text
from gridlens.llm.expressions import let, make_lookup, with_struct_fields
from gridlens.llm.tables import persist_to_scratch
from gridlens.operators.layout import broadcast_if_small

_STEM_LENGTHS = (5, 7)
# Cap term frequency so that a weak term cannot dominate the score through repetition.
_MAX_TERM_FREQUENCY = 4
_L1_PENALTY, _L2_PENALTY, _STEPS = 0.1, 0.05, 300


@dataclass(frozen=True)
class ToxicityModel:
    characters: np.ndarray
    weights: dict[str, float]
    length_weight: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 4_000,
) -> ToxicityModel:
    """Fit the character model on all `docs` and the classifier on those with a 0/1 `toxic` value in `labels`.

    Training uses at most `max_examples` labelled rows, sampled by id hash, and the `max_terms` terms most
    associated with the toxic label. Term weights are non-negative, so benign words cannot offset an
    insult. Null ids and labels are ignored, and conflicting labels resolve to toxic. With no toxic
    examples, every document scores below 0.5.
    """
    char_model = fit_character_model(docs)
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_examples), "doc_id"
    )
    # Deduplicate by id so that duplicate rows cannot push the sample past `max_examples`.
    labelled = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = persist_to_scratch(
        labelled.withColumn("text", deobfuscate_text(col("text"), char_model)),
        "examples",
    )

    log_ratios = _select_discriminative_terms(examples, max_terms)
    lookup_index = make_lookup(
        {term: index for index, term in enumerate(log_ratios)}, "int"
    )
    features_df = with_struct_fields(
        examples, _extract_features(col("text"), log_ratios)
    )
    term_indices = transform("terms", lookup_index).alias("numbers")
    table = (
        features_df.select("doc_id", "toxic", "length", term_indices, "uses")
        .toArrow()
        .sort_by("doc_id")
    )
    index_lists = table["numbers"].combine_chunks()
    col_indices = index_lists.flatten().to_numpy()
    scales = np.array(list(log_ratios.values()))
    weights, length_weight, intercept = _fit_logistic(
        np.repeat(np.arange(len(index_lists)), index_lists.value_lengths().to_numpy()),
        col_indices,
        table["uses"].combine_chunks().flatten().to_numpy() * scales[col_indices],
        table["length"].to_numpy(),
        table["toxic"].to_numpy().astype(float),
    )
    term_weights = {
        term: weight * log_ratios[term]
        for term, weight in zip(log_ratios, weights.tolist())
        if weight > 0
    }
    return ToxicityModel(char_model, term_weights, length_weight, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `restored` (deobfuscated text), `toxic_terms` (largest contribution first) and a `score` from 0 to 1.

    Scoring uses the full text and no other column. Null or empty text has no terms and scores like any short
    non-toxic text. Duplicate rows get the same score, and empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    lookup_weight = make_lookup(model.weights, "double")

    def score_term(term: Column, frequency: Column) -> Column:
        return struct(
            (lookup_weight(term) * frequency).alias("evidence"), term.alias("term")
        )

    def predict(features: Column) -> Column:
        scored_terms = sort_array(
            zip_with(features["terms"], features["uses"], score_term), asc=False
        )
        weighted_sum = aggregate(
            scored_terms["evidence"], lit(0.0), lambda acc, x: acc + x
        )
        logit = (
            model.intercept + model.length_weight * features["length"] + weighted_sum
        )
        return struct(
            scored_terms["term"].alias("toxic_terms"),
            (1 / (1 + exp(-logit))).alias("score"),
        )

    deobfuscated = docs.withColumn(
        "restored", deobfuscate_text(col("text"), model.characters)
    )
    return with_struct_fields(
        deobfuscated, let(_extract_features(col("restored"), model.weights), predict)
    )


def _extract_terms(text: Column) -> Column:
    patterns = [
        r"\p{L}+",
        *(rf"(?<!\p{{L}})\p{{L}}{{{length}}}(?=\p{{L}})" for length in _STEM_LENGTHS),
    ]
    return concat(*(regexp_extract_all(text, lit(pattern), 0) for pattern in patterns))


def _extract_features(text: Column, vocabulary: Collection[str]) -> Column:
    """Return a struct of in-vocabulary `terms`, their capped frequencies (`uses`) and the log-scaled `length`."""

    def featurize(terms: Column) -> Column:
        def count_terms(matched: Column) -> Column:
            distinct = array_distinct(matched)
            frequencies = transform(
                distinct, lambda term: size(matched) - size(array_remove(matched, term))
            )
            capped = transform(
                frequencies, lambda count: least(count, lit(_MAX_TERM_FREQUENCY))
            )
            length = log1p(size(terms) / 1000)
            return struct(
                distinct.alias("terms"), capped.alias("uses"), length.alias("length")
            )

        return let(F.filter(terms, lambda term: term.isin(*vocabulary)), count_terms)

    return let(_extract_terms(text), featurize)


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the terms most overrepresented in toxic examples, mapped to their scaled log-count ratios.

    Scaling features by this ratio weakens regularization for terms that are predictive
    on their own ("Baselines and Bigrams", Wang and Manning, 2012).
    """
    num_toxic, num_examples = examples.agg(count_if("toxic"), F.count("*")).first()
    prior = (num_toxic + 0.5) / (num_examples + 1)
    doc_terms = examples.select(
        "toxic", explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )
    counts = doc_terms.groupBy("term").agg(
        count_if("toxic").alias("toxic"), F.count("*").alias("all")
    )
    toxic = col("toxic")
    clean = col("all") - col("toxic")
    excess = (toxic - prior * col("all")) / sqrt("all")
    log_ratio = log((toxic + 0.5) / prior / ((clean + 0.5) / (1 - prior))) / 4
    top_terms = (
        counts.filter((toxic >= 2) & (excess > 0) & (log_ratio > 0))
        .orderBy(excess.desc(), "term")
        .limit(max_terms)
    )
    return dict(top_terms.select("term", log_ratio).collect())


def _fit_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative term weights, a non-positive length weight and the intercept with projected Adam.

    Features are in COO format: example `row_indices[i]` has `values[i]` for term `col_indices[i]`. An empty
    non-toxic example is appended so that the fit is well defined without training data.
    """
    lengths = np.append(lengths, 0)
    labels = np.append(labels, 0)
    num_terms = col_indices.max(initial=-1) + 1
    params, first_moment, second_moment = np.zeros((3, num_terms + 2))
    for step in range(_STEPS):
        logits = (
            np.bincount(row_indices, params[col_indices] * values, len(labels))
            + params[-2] * lengths
            + params[-1]
        )
        error = 0.5 * (1 + np.tanh(logits / 2)) - labels
        term_grad = (
            np.bincount(col_indices, error[row_indices] * values, num_terms)
            + _L1_PENALTY
            + _L2_PENALTY * params[:-2]
        )
        grad = np.append(term_grad, [(error * lengths).sum(), error.sum()])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        params -= (
            0.3 * (1 - step / _STEPS) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-2], params[-2] = np.maximum(params[:-2], 0), min(params[-2], 0)
    return params[:-2], float(params[-2]), float(params[-1])
