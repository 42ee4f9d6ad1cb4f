"""Detect licence notices with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph a licence
family or the unknown class. A prediction is confirmed if the paragraph also contains most of the
n-grams of one of that family's templates. No Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    flatten,
    get,
    inline_outer,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from hearthlog.llm.license_notices import NOTICE_PREFIXES, HARD_NEGATIVES, TEMPLATES
from hearthlog.operators.frames import create_summary_table
from hearthlog.schemas import COUNT, TEXT, schema
from hearthlog.sources.scratch import materialize

UNKNOWN = "unknown"

# N-grams consisting only of these stop words are excluded from the features.
_STOP_WORD_PATTERN = (
    "(a|an|and|are|as|at|be|by|for|from|in|is|it|of|on|or|that|the|this|to|was|with)"
)
_VARIANTS_PER_SENTENCE = 32
_CALIBRATION_SPLIT_DIVISOR = 4
_KEPT_WORDS_PERCENT = 88
_SCATTERED_WORDS_PERCENT = 15
_REG_PARAM = 2e-4
# Label smoothing: calibration assumes this fraction of labels is wrong to avoid overconfidence.
_LABEL_NOISE = 0.01
_TEMPERATURES = [2 ** (step / 4) for step in range(-4, 7)]
_UNKNOWN_OFFSETS = [step / 2 for step in range(-6, 7)]
_RUN_KEYS = ["doc_id", "first_no", "wording"]
_PART_KEYS = [*_RUN_KEYS, "part_no"]
_SENTENCES_SCHEMA = schema(template=COUNT, label=COUNT, family=TEXT, text=TEXT)
_WEIGHTS_SCHEMA = schema(gram=TEXT, weights=ArrayType(DoubleType()))


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier whose size depends only on its templates, not on the corpus.

    Attributes:
        families: Class names, with ``UNKNOWN`` first.
        intercepts: The intercept (baseline logit) of each class.
        features: Per-class ``weights`` for each ``gram``, plus its ``shares``: one
            ``(family, template, share)`` for every template that contains it.
        word_pairs: All template bigrams, used to detect notices wrapped across lines.
        temperature: Divisor applied to the logits to produce calibrated probabilities.
    """

    families: Sequence[str]
    intercepts: Sequence[float]
    features: DataFrame
    word_pairs: Sequence[str]
    temperature: float = 1.0


def train_license_model(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
) -> LicenseModel:
    """Fit and calibrate the classifier on a fixed number of variants of each input sentence.

    Variants are generated by dropping words and adding prefixes. The unknown class is trained on
    the hard negatives and on sparse word samples from the templates. A quarter of the variants is
    held out to select the temperature and unknown-class intercept that minimise log loss.
    """
    families = [UNKNOWN, *sorted(templates)]
    texts_by_family = {UNKNOWN: hard_negatives, **templates}
    rows = [
        (label, name, text)
        for label, name in enumerate(families)
        for text in texts_by_family[name]
    ]
    sentences = create_summary_table(
        spark, [(i, *row) for i, row in enumerate(rows)], _SENTENCES_SCHEMA
    )

    examples = materialize(_generate_variants(sentences))
    training = examples.filter("NOT calibrates")
    vocabulary = sorted(
        row[0] for row in training.select(explode("grams")).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=_REG_PARAM, standardization=False, maxIter=60
    )
    lr_model = regression.fit(vectorizer.transform(training))

    weight_rows = zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    )
    weights = create_summary_table(spark, weight_rows, _WEIGHTS_SCHEMA)
    shares = (
        sentences.filter("label > 0")
        .withColumn("grams", _feature_ngrams(_tokenize("text")))
        .withColumn("part", expr("(family, template, 1 / size(grams) AS share)"))
        .withColumn("gram", explode("grams"))
        .groupBy("gram")
        .agg(collect_list("part").alias("shares"))
    )
    features = materialize(weights.join(shares, "gram", "left").coalesce(1))
    bigrams = (
        sentences.filter("label > 0")
        .select(explode(_bigrams(_tokenize("text"))))
        .dropna()
    )
    word_pairs = sorted({row[0] for row in bigrams.collect()})
    model = LicenseModel(
        families, lr_model.interceptVector.toArray().tolist(), features, word_pairs
    )
    return _calibrate(model, examples.filter("calibrates"))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_template_share: float = 0.6,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Return one row for each paragraph that the classifier assigns to a licence family.

    The columns are ``doc_id``, zero-based ``paragraph_no``, ``family``, calibrated ``probability``,
    ``template_share`` (the highest fraction of n-grams matched in any template of that family) and
    ``confirmed`` (whether that fraction reaches ``min_template_share``). ``paragraph_break`` is
    a regular expression.

    Wrapped lines are handled automatically. A run of continuation lines of any length is also
    classified as one paragraph, numbered by its first line. Its individual lines are then reported
    only where they confirm something that the run does not account for.

    Every paragraph is classified; one with no in-vocabulary n-grams is unknown. Null and empty
    texts produce no rows. Duplicate rows are reported once, and a null id is treated as a valid id.
    """
    parts = _split_runs_and_lines(docs, paragraph_break, model.word_pairs)
    # Unlike array functions, generators share whole-stage codegen with the join that follows.
    ngrams = parts.select(*_PART_KEYS, "words", posexplode_outer("words")).selectExpr(
        *_PART_KEYS,
        "explode(array(col, concat(col, ' ', get(words, pos + 1)))) AS gram",
    )
    exp_logits = transform(
        "logits", lambda x: exp((x - array_max("logits")) / model.temperature)
    )
    top_class_pos = array_position("logits", array_max("logits")).cast("int")
    template_shares = """transform(array_distinct(shares.template), template ->
        aggregate(shares, 0D, (total, part) -> total + if(part.template = template, part.share, 0))
    )"""
    finding = struct("family", "template_share", "confirmed")
    run_window = Window.partitionBy(*_RUN_KEYS)
    # One line of a wrapped notice may match a related licence, but with a lower template share
    # than the full run has for the correct one.
    is_reported = """CASE WHEN part_no = 0 THEN confirmed OR NOT any_confirmed
        WHEN whole IS NULL THEN true
        WHEN NOT whole.confirmed THEN any_confirmed
        ELSE family != whole.family AND template_share >= whole.template_share END"""
    return (
        _score_ngrams(ngrams, _PART_KEYS, model)
        .withColumn("family", element_at(lit(list(model.families)), top_class_pos))
        .filter(col("family") != UNKNOWN)
        .withColumn("shares", expr("filter(shares, part -> part.family = family)"))
        .select(
            *_PART_KEYS,
            "family",
            F.round(1 / _array_sum(exp_logits), 6).alias("probability"),
            expr(
                f"round(coalesce(array_max({template_shares}), 0), 6) AS template_share"
            ),
        )
        .withColumn("confirmed", col("template_share") >= min_template_share)
        .withColumn("whole", F.max(when(col("part_no") == 0, finding)).over(run_window))
        .withColumn("any_confirmed", F.max("confirmed").over(run_window))
        .filter(is_reported)
        .withColumn("paragraph_no", expr("first_no + greatest(part_no - 1, 0)"))
        .select(
            "doc_id",
            "paragraph_no",
            "family",
            "probability",
            "template_share",
            "confirmed",
        )
    )


def summarise_licenses_by_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Summarise ``scan_licenses`` findings by ``doc_id``, returning one row per row of ``docs``.

    ``license`` is the confirmed family with the highest template share, so a notice outranks a
    mention of another licence, or ``UNKNOWN`` if none is confirmed. Ties are broken by
    ``probability`` and then family name, both descending. ``licenses`` is a comma-separated list
    of all confirmed families.
    """
    confirmed = when(
        col("confirmed"), struct("template_share", "probability", "family")
    )
    summaries = findings.groupBy(col("doc_id").alias("found_in")).agg(
        F.max(confirmed).alias("best"),
        array_join(sort_array(collect_set(confirmed["family"])), ",").alias("licenses"),
        count_if("confirmed").alias("n_confirmed"),
        expr("count_if(NOT confirmed) AS n_unconfirmed"),
    )
    return (
        docs.select("doc_id")
        .join(summaries, expr("doc_id <=> found_in"), "left")
        .selectExpr(
            "doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS license",
            "best.probability",
            "coalesce(licenses, '') AS licenses",
            "zeroifnull(n_confirmed) AS n_confirmed",
            "zeroifnull(n_unconfirmed) AS n_unconfirmed",
        )
    )


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _split_runs_and_lines(
    docs: DataFrame, line_break: str, word_pairs: Sequence[str]
) -> DataFrame:
    """Tokenize each run of lines as part 0, and each line of a multi-line run as a further part.

    A line continues the previous one if the two words around the break form a template bigram, or
    if it starts with a lowercase letter.
    """

    def is_run_start(line_no: Column) -> Column:
        prev_word = try_element_at(get("words", line_no - 1), lit(-1))
        bigram = concat(prev_word, lit(" "), get(get("words", line_no), 0))
        starts_lowercase = get("lines", line_no).rlike(r"^[^\p{L}\p{N}]*+\p{Ll}")
        return bigram.isNull() | ~(bigram.isin(*word_pairs) | starts_lowercase)

    def build_run(start: Column, run_no: Column) -> Column:
        n_lines = coalesce(get("firsts", run_no + 1), size("lines")) - start
        lines, words = (
            F.slice(name, start + 1, n_lines) for name in ("lines", "words")
        )
        parts = when(n_lines > 1, concat(array(flatten(words)), words)).otherwise(words)
        content_hash = xxhash64(lines).alias("wording")
        return struct(start.alias("first_no"), content_hash, parts.alias("parts"))

    # Spark does not infer filters from outer generators, so tokenization runs only once.
    return (
        docs.select(
            "doc_id", split(coalesce("text", lit("")), line_break).alias("lines")
        )
        .withColumn("words", transform("lines", _tokenize))
        .withColumn(
            "firsts", F.filter(sequence(lit(0), size("lines") - 1), is_run_start)
        )
        .select("doc_id", inline_outer(transform("firsts", build_run)))
        .select(*_RUN_KEYS, posexplode_outer("parts").alias("part_no", "words"))
    )


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))


def _feature_ngrams(words: Column) -> Column:
    ngrams = array_distinct(concat(words, _bigrams(words)))
    return F.filter(
        ngrams,
        lambda ngram: ~ngram.rlike(f"^{_STOP_WORD_PATTERN}( {_STOP_WORD_PATTERN})?$"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _generate_variants(sentences: DataFrame) -> DataFrame:
    """Augment sentences into labelled sets of ``grams``.

    Variant 0 is the original sentence. Every eighth is a sparse word sample, labelled unknown.
    """

    def hash_percent(*salts: Column | str) -> Column:
        return pmod(xxhash64("template", "variant", *salts), 100)

    is_original = expr("variant = 0")
    is_sparse = expr("variant % 8 = 7")
    sample_percent = when(is_sparse, _SCATTERED_WORDS_PERCENT).otherwise(
        _KEPT_WORDS_PERCENT
    )
    sampled_words = F.filter(
        _tokenize("text"), lambda _, i: is_original | (hash_percent(i) < sample_percent)
    )
    prefix = get(
        lit(list(NOTICE_PREFIXES)),
        pmod(hash_percent("text"), 3 * len(NOTICE_PREFIXES)).cast("int"),
    )
    allows_prefix = (col("label") > 0) & ~is_original & ~is_sparse
    prefix_words = _tokenize(coalesce(when(allows_prefix, prefix), lit("")))
    return (
        sentences.withColumn(
            "variant", explode(lit(list(range(_VARIANTS_PER_SENTENCE))))
        )
        .withColumn("words", concat(prefix_words, sampled_words))
        .select(
            "template",
            "variant",
            when(is_sparse, 0).otherwise(col("label")).alias("label"),
            _feature_ngrams(col("words")).alias("grams"),
            (~is_original & (hash_percent() < 100 / _CALIBRATION_SPLIT_DIVISOR)).alias(
                "calibrates"
            ),
        )
    )


def _score_ngrams(
    ngrams: DataFrame, keys: Sequence[str], model: LicenseModel
) -> DataFrame:
    """Compute ``logits`` and ``shares`` from each key's distinct in-vocabulary n-grams.

    Keys with no such n-grams are omitted.
    """
    features = broadcast(model.features)
    logits = [
        F.sum(col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    # Each set is bounded by the vocabulary size, and the second aggregation needs no extra shuffle.
    return (
        ngrams.join(features, "gram", "left_semi")
        .groupBy(*keys)
        .agg(collect_set("gram").alias("grams"))
        .select(*keys, explode("grams").alias("gram"))
        .join(features, "gram")
        .groupBy(*keys)
        .agg(
            array(*logits).alias("logits"),
            flatten(collect_list("shares")).alias("shares"),
        )
    )


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    ngrams = held_out.withColumn("gram", explode("grams"))
    scaled_logits = (
        "transform(logits, (x, class) -> (x + if(class = 0, offset, 0)) / temperature)"
    )
    label_term = (1 - _LABEL_NOISE) * get("scaled", "label")
    smoothing_term = _LABEL_NOISE * _array_sum(col("scaled")) / len(model.families)
    loss = (
        log(_array_sum(transform("scaled", lambda x: exp(x))))
        - label_term
        - smoothing_term
    )
    _, temperature, offset = min(
        _score_ngrams(ngrams, ["template", "variant", "label"], model)
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("offset", explode(lit(_UNKNOWN_OFFSETS)))
        .withColumn("scaled", expr(scaled_logits))
        .groupBy("temperature", "offset")
        .agg(avg(loss).alias("loss"))
        .select("loss", "temperature", "offset")
        .collect()
    )
    intercepts = [model.intercepts[0] + offset, *model.intercepts[1:]]
    return replace(model, intercepts=intercepts, temperature=temperature)
