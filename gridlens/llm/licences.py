"""Detect the licence families referenced in a document's paragraphs.

A multinomial logistic regression over word unigrams and bigrams predicts a family or `unknown` for every
paragraph. A prediction is confirmed if the paragraph contains most of one of that family's templates. The
model weights are embedded in the query as literals, so scanning is a projection without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gridlens.llm.expressions import nested_literal, let, make_lookup, text_or_empty
from gridlens.llm.licence_notices import HARD_NEGATIVES, TEMPLATES
from gridlens.llm.tables import persist_to_scratch

UNKNOWN = "unknown"

# A paragraph ends at an empty line or with a line that ends a sentence, so wrapped lines stay together.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
_EXAMPLES_PER_CLASS = 400
_HELD_OUT_SHARE, _WORD_DROPOUT = 0.25, 0.06


@dataclass(frozen=True)
class LicenceModel:
    """Fitted licence classifier. `classes[0]` is `unknown`; `weights` and `intercepts` have one value per class."""

    classes: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    template_bigrams: dict[str, list[list[str]]]

    def margins(self, words: Column) -> Column:
        lookup_weights = make_lookup(self.weights, "array<double>")
        return aggregate(
            array_distinct(
                F.filter(_ngrams(words), lambda ngram: ngram.isin(*self.weights))
            ),
            nested_literal(self.intercepts, "array<double>"),
            lambda margins, ngram: zip_with(
                margins, lookup_weights(ngram), lambda margin, weight: margin + weight
            ),
        )


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_background: int = 2_000,
) -> LicenceModel:
    """Train the classifier on copies of `templates` with word dropout, half of them prefixed with corpus text.

    The `unknown` class is trained on `hard_negatives` and on background paragraphs that resemble no template,
    sampled by hash, one each from at most `max_background` documents. A quarter of the examples is held out to
    calibrate the temperature and the `unknown` bias by log loss. An empty corpus trains without background text.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *templates]
    class_templates = _build_class_templates(
        spark, [hard_negatives, *templates.values()]
    )
    template_rows = class_templates.select(
        "label", _ngrams(col("words")), array_distinct(_bigrams(col("words")))
    ).collect()
    vocabulary = sorted({ngram for _, ngrams, _ in template_rows for ngram in ngrams})
    template_bigrams = {
        family: [row[2] for row in template_rows if classes[row[0]] == family]
        for family in templates
    }

    background = _sample_background_paragraphs(
        docs, sum(template_bigrams.values(), []), max_background
    )
    examples = persist_to_scratch(
        _build_training_examples(class_templates, background), "licence-examples"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    train_df = vectorizer.transform(
        examples.filter(~col("held_out")).withColumn("ngrams", _ngrams(col("words")))
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=50,
    )
    lr_model = estimator.fit(train_df)
    ngram_coefficients = zip(
        vocabulary, lr_model.coefficientMatrix.toArray().round(4).T.tolist()
    )
    weights = {ngram: values for ngram, values in ngram_coefficients if any(values)}
    model = LicenceModel(
        classes,
        weights,
        lr_model.interceptVector.toArray().round(4).tolist(),
        template_bigrams,
    )
    return _calibrate(model, examples.filter("held_out"))


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add the detected `notices`, the sorted confirmed `licences` and the most likely `licence`.

    A notice is a paragraph classified into a family with at least `min_probability`. Its fields are the
    zero-based `paragraph` index, `family`, `probability`, `similarity` (the largest fraction of a template's
    bigrams found in the paragraph) and `confirmed` (similarity of at least `min_similarity`). A paragraph
    matches at most one family. `licence` is the family of the most probable confirmed notice, with ties broken
    by paragraph order. It defaults to `unknown`, including for null or empty text. Paragraphs are never
    truncated, duplicate rows get the same result, and empty input returns no rows.
    """
    classes = nested_literal(model.classes, "array<string>")
    bigrams_by_class = [model.template_bigrams.get(name, []) for name in model.classes]
    templates = nested_literal(bigrams_by_class, "array<array<array<string>>>")

    def detect_notice(words: Column, paragraph_index: Column) -> Column:
        def classify(margins: Column) -> Column:
            best_class = (array_position(margins, array_max(margins)) - 1).cast("int")
            probability = exp(array_max(margins) - _log_sum_exp(margins))

            def build_notice(similarity: Column) -> Column:
                fields = {
                    "paragraph": paragraph_index,
                    "family": classes[best_class],
                    "probability": probability,
                }
                fields |= {
                    "similarity": similarity,
                    "confirmed": similarity >= min_similarity,
                }
                return struct(*(value.alias(name) for name, value in fields.items()))

            similarity = _max_containment(words, templates[best_class])
            return when(
                (best_class > 0) & (probability >= min_probability),
                let(similarity, build_notice),
            )

        return let(model.margins(words), classify)

    def filter_confirmed(notices: Column) -> Column:
        return F.filter(notices, lambda notice: notice["confirmed"])

    def build_sort_key(notice: Column) -> Column:
        return struct(
            -notice["probability"],
            notice["paragraph"],
            notice["family"].alias("family"),
        )

    predictions = transform(
        _split_paragraphs(),
        lambda text, i: let(_tokenize(text), lambda words: detect_notice(words, i)),
    )
    with_notices = docs.withColumn(
        "notices", F.filter(predictions, lambda notice: notice.isNotNull())
    )
    top_family = array_min(transform(filter_confirmed(col("notices")), build_sort_key))[
        "family"
    ]
    families = sort_array(array_distinct(filter_confirmed(col("notices"))["family"]))
    return with_notices.withColumns(
        {"licences": families, "licence": coalesce(top_family, lit(UNKNOWN))}
    )


def _split_paragraphs() -> Column:
    return F.filter(
        split(text_or_empty(), _PARAGRAPH_END_PATTERN),
        lambda paragraph: paragraph.rlike(r"\S"),
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licence"), lit("license")), lit(r"[\p{L}0-9]+"), 0
    )


def _bigrams(words: Column) -> Column:
    return transform(
        F.slice(words, 2, size(words)),
        lambda next_word, i: concat_ws(" ", words[i], next_word),
    )


def _ngrams(words: Column) -> Column:
    return concat(words, _bigrams(words))


def _max_containment(words: Column, templates: Column) -> Column:
    def score_templates(bigrams: Column) -> Column:
        return transform(
            templates,
            lambda template: try_divide(
                size(array_intersect(bigrams, template)), size(template)
            ),
        )

    return coalesce(array_max(let(let(words, _bigrams), score_templates)), lit(0.0))


def _log_sum_exp(margins: Column) -> Column:
    def compute_with_shift(max_margin: Column) -> Column:
        return max_margin + log(
            aggregate(
                margins, lit(0.0), lambda acc, margin: acc + exp(margin - max_margin)
            )
        )

    return let(array_max(margins), compute_with_shift)


def _hash_to_unit_interval(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic value in [0, 1)."""
    return pmod(xxhash64(*keys), lit(10_000)) / 10_000


def _build_class_templates(
    spark: SparkSession, texts_by_class: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each template's `label`, `words` and the number of `copies` needed to balance the classes."""
    rows = [
        {"label": label, "text": text, "copies": -(-_EXAMPLES_PER_CLASS // len(texts))}
        for label, texts in enumerate(texts_by_class)
        for text in texts
    ]
    templates = spark.range(0, 1, 1, 1).select(
        inline(nested_literal(rows, "array<struct<label:int,text:string,copies:int>>"))
    )
    return templates.select("label", _tokenize(col("text")).alias("words"), "copies")


def _sample_background_paragraphs(
    docs: DataFrame, templates: list[list[str]], limit: int
) -> list[list[str]]:
    """Sample tokenized paragraphs that resemble no template, truncated to a typical length for training."""
    sampled_hashes = (
        docs.select(xxhash64("text").alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(limit)
    )
    texts = docs.select("text", xxhash64("text").alias("lot")).join(
        broadcast(sampled_hashes), "lot"
    )
    paragraph = let(
        _split_paragraphs(),
        lambda paragraphs: get(
            paragraphs, pmod("lot", greatest(size(paragraphs), lit(1))).cast("int")
        ),
    )
    sample = (
        texts.select("lot", F.slice(_tokenize(paragraph), 1, 200).alias("words"))
        .groupBy("lot")
        .agg(F.max("words"))
    )
    templates_col = nested_literal(templates, "array<array<string>>")
    scored = sample.toDF("lot", "words").withColumn(
        "similarity", _max_containment(col("words"), templates_col)
    )
    return [
        row.words
        for row in sorted(scored.collect())
        if row.words and row.similarity < 0.5
    ]


def _build_training_examples(
    class_templates: DataFrame, background: list[list[str]]
) -> DataFrame:
    background_col = nested_literal(background or [[]], "array<array<string>>")
    copies = class_templates.select(
        "label", "words", explode(sequence(lit(1), "copies")).alias("copy")
    )
    copies = copies.withColumn("lot", xxhash64("words", "copy"))
    after_dropout = F.filter(
        "words", lambda word, i: _hash_to_unit_interval("lot", i) >= _WORD_DROPOUT
    )
    prefix = background_col[pmod("lot", lit(max(len(background), 1))).cast("int")]
    words = when(col("copy") % 2 == 0, concat(prefix, after_dropout)).otherwise(
        after_dropout
    )
    negatives = (
        class_templates.limit(1)
        .select(posexplode(background_col).alias("lot", "words"))
        .withColumn("label", lit(0))
    )
    examples = copies.select("label", words.alias("words"), "lot").unionByName(
        negatives
    )
    return examples.select(
        "label",
        "words",
        (_hash_to_unit_interval("lot") < _HELD_OUT_SHARE).alias("held_out"),
    ).coalesce(1)


def _calibrate(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Grid-search the margin scale and `unknown` bias that minimize held-out log loss, and apply them."""
    grid = [
        {"scale": scale / 10, "bias": bias / 2}
        for scale in range(6, 21, 2)
        for bias in range(-6, 7)
    ]
    scored = persist_to_scratch(
        held_out.select("label", model.margins(col("words")).alias("margins")),
        "licence-margins",
    )
    trials = scored.select(
        "*", inline(nested_literal(grid, "array<struct<scale:double,bias:double>>"))
    )
    adjusted = transform(
        "margins",
        lambda m, i: m * col("scale") + when(i == 0, col("bias")).otherwise(0),
    )
    loss = let(adjusted, lambda margins: _log_sum_exp(margins) - margins[col("label")])
    losses = trials.groupBy("scale", "bias").agg(F.round(avg(loss), 9).alias("loss"))
    _, scale, bias = min(losses.select("loss", "scale", "bias").collect())
    intercepts = [
        value * scale + bias * (name == UNKNOWN)
        for name, value in zip(model.classes, model.intercepts)
    ]
    weights = {
        ngram: [round(value * scale, 4) for value in values]
        for ngram, values in model.weights.items()
    }
    return replace(model, weights=weights, intercepts=intercepts)
