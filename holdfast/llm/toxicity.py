"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

Each match is weighted by its confidence and by how much its context resembles abuse rather than
quotation (see `lexicon`). Labelled data is used to learn additional terms and stems, per-term
misspelling confidences, an allowlist of similar benign words, and the decision threshold.
Scoring is a single pass over the texts, with no shuffle.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    exp,
    explode,
    get,
    inline_outer,
    left,
    length,
    lit,
    log1p,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    xxhash64,
)

from holdfast.llm.corpus import in_fold, read_table, sanitize_text
from holdfast.llm.lexicon import SUFFIX_WILDCARD, JVM_WORD_PATTERN, Lexicon
from holdfast.llm.tasks import make_row_udf, repartition_small_input
from holdfast.operators.frames import union_all
from holdfast.runtime import materialize

# English, German, French and Spanish insults that seed the lexicon before training.
SEED_TERMS = """
    asshole bastard bitch cretin dumbass idiot imbecile jackass moron scumbag stupid
    arschloch dummkopf mistkerl vollidiot abruti connard imbécile salaud
    cabrón estúpido gilipollas idiota pendejo
""".split()

# Benign words at edit distance 1 from a seed term.
SEED_ALLOWLIST = """
    batch birch botch bustard butch cretan ditch hitch idiom idioma itch pitch witch
    boron maron moran mormon morn moro moros salad
""".split()

THRESHOLD = 0.5
SEED_LOG_ODDS = 4.0
WORD_LOG_ODDS = -6.0
STEM_LOG_ODDS = -8.0
STEM_LENGTHS = range(4, 8)
TERM_PURITY = 0.95
LABEL_NOISE_RATE = 0.01
MISSPELLING_CONFIDENCE = (1.0, 0.85, 0.75)
MIN_CONFIDENCE = 0.3

_HIT_SCHEMA = (
    "struct<word: string, term: string, edits: int, trust: double, context: double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic calibration curve that scores 0.5 when evidence is `midpoint`."""

    lexicon: Lexicon
    midpoint: float = 0.4
    slope: float = 8.0

    def assess(self, text: Column | str) -> Column:
        """Return a full text's `score` (0 to 1), `evidence` and `hits`, treating null as empty."""
        return_type = (
            f"struct<score: double, evidence: double, hits: array<{_HIT_SCHEMA}>>"
        )
        return make_row_udf(self._assess, return_type)(sanitize_text(text))

    def log_odds(self, evidence):
        return self.slope * (np.log1p(evidence) - math.log1p(self.midpoint))

    def _assess(self, text: str) -> tuple:
        hits = self.lexicon.hits(text)
        # Square the weights so that weak matches in a long text don't add up to a strong one.
        evidence = math.fsum((hit.trust * hit.context) ** 2 for hit in hits)
        return _sigmoid(self.log_odds(evidence)), evidence, hits


def build_untrained_model(terms: Iterable[str] = SEED_TERMS) -> ToxicityModel:
    """Build a model whose lexicon contains only the given lower-case terms."""
    return ToxicityModel(
        _build_fuzzy_lexicon(dict.fromkeys(terms, _sigmoid(SEED_LOG_ODDS)))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    max_per_class: int = 10_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a model on the `docs` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, toxic).

    Up to `max_per_class` labels per class are sampled by id hash. The model retains every learned
    term, stem and allowlisted word and is serialised with each task, so exceeding `max_terms` in
    any of these categories raises `ValueError`. The threshold is calibrated to the class
    proportions of the full label set. Null ids and labels are dropped, labels are deduplicated,
    and an id sampled with both labels is treated as toxic. If either class has no words, the
    untrained model is returned. Other columns are ignored.
    """
    seeds = list(seed_terms)
    labels = materialize(_filter_valid_labels(labels))
    sample = repartition_small_input(
        materialize(_sample_labelled_docs(docs, labels, max_per_class))
    )
    vocabulary = materialize(
        sample.select("toxic", explode(_extract_words()).alias("word"))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    n_toxic, n_clean = vocabulary.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic or not n_clean:
        return build_untrained_model(seeds)
    toxic_rate = min(n_toxic / (n_toxic + n_clean), 0.9)
    terms = _learn_terms(sample, vocabulary, toxic_rate, seeds, max_terms)
    terms |= _learn_stems(
        vocabulary.filter(~col("word").isin(*terms)), toxic_rate, max_terms
    )
    lexicon, singletons = _learn_misspellings(terms, vocabulary, toxic_rate, max_terms)
    # Allowlist benign singletons only after calibration, so they match as unseen words will.
    model = _calibrate(
        ToxicityModel(lexicon), sample, _compute_class_weights(labels, max_per_class)
    )
    return replace(model, lexicon=Lexicon(lexicon.terms, lexicon.innocent | singletons))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score, predicted (1 if score >= `THRESHOLD`) and lexicon hits for each row.

    The score depends only on the text. Null and empty texts get the minimum score, null and
    duplicate ids are passed through, and other columns are ignored.
    """
    scored_df = repartition_small_input(docs).select(
        "doc_id", model.assess("text").alias("found")
    )
    predicted = (col("found.score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", "found.score", predicted.alias("predicted"), "found.hits"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that `score_toxicity` classifies as clean, preserving all columns."""
    return docs.filter(model.assess("text")["score"] < THRESHOLD)


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(JVM_WORD_PATTERN), 0)


def _build_fuzzy_lexicon(confidences: Mapping[str, float]) -> Lexicon:
    """Build a lexicon allowing one edit in terms of 5-8 letters, two in 9+, and none in stems."""

    def get_edit_weights(term: str) -> tuple[float, ...]:
        return MISSPELLING_CONFIDENCE[
            : 1 if term.endswith(SUFFIX_WILDCARD) else (len(term) + 3) // 4
        ]

    terms = {
        term: [conf * w for w in get_edit_weights(term)]
        for term, conf in confidences.items()
    }
    return Lexicon(terms, set(SEED_ALLOWLIST).difference(terms))


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    label = col("toxic").cast("int")
    valid_df = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_df.select("doc_id", (label == 1).alias("toxic")).distinct()


def _compute_class_weights(labels: DataFrame, max_per_class: int) -> dict[bool, float]:
    """Return the inverse sampling rate of each class."""
    counts = labels.groupBy("toxic").count().collect()
    return {is_toxic: count / min(count, max_per_class) for is_toxic, count in counts}


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    sampled_labels = union_all(
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (False, True)
    )
    doc_labels = broadcast(
        sampled_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    labelled_docs = docs.select("doc_id", "text").join(doc_labels, "doc_id")
    return labelled_docs.withColumn("text", sanitize_text("text"))


def _enforce_term_limit(max_terms: int, terms_df: DataFrame) -> DataFrame:
    if (count := terms_df.count()) > max_terms:
        raise ValueError(
            f"The labels teach {count} words of one kind; max_terms is {max_terms}"
        )
    return terms_df


def _log_likelihood_ratio(toxic_rate: float) -> Column:
    """Return the log-likelihood ratio of a word's class counts: toxic term vs. ordinary word."""
    toxic_weight = math.log(TERM_PURITY / toxic_rate)
    clean_weight = math.log((1 - TERM_PURITY) / (1 - toxic_rate))
    return col("toxic") * toxic_weight + col("clean") * clean_weight


def _learn_terms(
    sample: DataFrame,
    vocabulary: DataFrame,
    toxic_rate: float,
    seeds: list[str],
    max_terms: int,
) -> dict[str, float]:
    """Return a confidence for each word that recurs in toxic texts and is rare in clean ones."""
    llr = _log_likelihood_ratio(toxic_rate)
    is_confident = llr > math.log(MIN_CONFIDENCE / (1 - MIN_CONFIDENCE)) - WORD_LOG_ODDS
    candidates = _enforce_term_limit(max_terms, vocabulary.filter(is_confident))

    def hash_context(*offsets: int) -> Column:
        return xxhash64(*[get("words", col("place") + offset) for offset in offsets])

    occurrences = materialize(
        sample.filter("toxic")
        .select("doc_id", _extract_words().alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .join(broadcast(candidates.select("word", "clean")), "word")
        .withColumns({"before": hash_context(-2, -1), "after": hash_context(1, 2)})
        .drop("words", "place")
    )
    # Deduplicate occurrences that share their left or right context. Otherwise every word of a
    # heavily duplicated toxic text would look like a term.
    deduped_counts = (
        occurrences.groupBy("word", "clean", "before")
        .agg(F.min("after").alias("after"))
        .groupBy("word", "clean")
        .agg(count_distinct("after").alias("toxic"))
        .filter(is_confident & (col("toxic") > 1))
    )
    # Drop words that always co-occur with a much more frequent term.
    max_term_count = F.max("toxic").over(Window.partitionBy("doc_id"))
    terms_df = (
        occurrences.select("doc_id", "word")
        .distinct()
        .join(broadcast(deduped_counts), "word")
        .withColumn("needed", 4 * col("toxic") >= max_term_count)
        .filter("needed")
        .select("word", llr)
        .distinct()
    )
    log_odds = {word: WORD_LOG_ODDS + value for word, value in terms_df.collect()}
    seed_llrs = dict(
        vocabulary.filter(col("word").isin(seeds)).select("word", llr).collect()
    )
    log_odds |= {seed: SEED_LOG_ODDS + seed_llrs.get(seed, 0.0) for seed in seeds}
    confidences = {word: _sigmoid(value) for word, value in sorted(log_odds.items())}
    return {word: conf for word, conf in confidences.items() if conf >= MIN_CONFIDENCE}


def _learn_stems(
    vocabulary: DataFrame, toxic_rate: float, max_stems: int
) -> dict[str, float]:
    """Return a confidence for each prefix shared by many words that occur only in toxic texts.

    This captures inflected insults whose individual forms are too rare to be learned as terms.
    """
    stem = concat(left("word", "length"), lit(SUFFIX_WILDCARD))
    is_clean = col("clean") > 0
    posterior = 1 / (1 + exp(-STEM_LOG_ODDS - _log_likelihood_ratio(toxic_rate)))
    stems = (
        vocabulary.withColumn("length", explode(lit(list(STEM_LENGTHS))))
        .filter(length("word") > col("length"))
        .groupBy(stem.alias("stem"))
        .agg(count_if(~is_clean).alias("toxic"), count_if(is_clean).alias("clean"))
        .withColumn(
            "trust", posterior * col("toxic") / (col("toxic") + col("clean") + 1)
        )
        .filter(col("trust") >= MIN_CONFIDENCE)
    )
    return dict(
        sorted(_enforce_term_limit(max_stems, stems).select("stem", "trust").collect())
    )


def _learn_misspellings(
    terms: Mapping[str, float],
    vocabulary: DataFrame,
    toxic_rate: float,
    max_benign_words: int,
) -> tuple[Lexicon, set[str]]:
    """Estimate each term's misspelling confidence from how often its fuzzy matches are toxic.

    Similar words from clean texts are allowlisted. Those that occur there only once (singletons)
    are returned separately, as a proxy for out-of-vocabulary benign words.
    """
    base_lexicon = _build_fuzzy_lexicon(terms)
    match_udf = make_row_udf(base_lexicon.read, "struct<edits: int, term: string>")
    matched_df = vocabulary.select("*", inline_outer(array(match_udf("word"))))
    fuzzy_matches = materialize(matched_df.filter(col("word") != col("term")))
    is_benign = _log_likelihood_ratio(toxic_rate) < 0
    benign_df = _enforce_term_limit(max_benign_words, fuzzy_matches.filter(is_benign))
    match_counts = (
        fuzzy_matches.filter(col("edits") > 0)
        .groupBy("term", "edits")
        .agg(count_if(~is_benign), count_if(is_benign & (col("clean") == 1)))
    )

    confidences = {
        term: list(by_edits) for term, by_edits in base_lexicon.terms.items()
    }
    for term, edits, n_toxic, n_clean in match_counts.collect():
        excess_toxic = max(n_toxic - n_clean * toxic_rate / (1 - toxic_rate), 0)
        edit_weight = (excess_toxic + MISSPELLING_CONFIDENCE[edits]) / (
            n_toxic + n_clean + 1
        )
        confidences[term][edits] = terms[term] * edit_weight
    for by_edits in confidences.values():
        while by_edits[-1] < MIN_CONFIDENCE:
            by_edits.pop()
    word_counts = dict(benign_df.select("word", "clean").collect())
    singletons = {word for word, count in word_counts.items() if count == 1}
    return (
        Lexicon(confidences, base_lexicon.innocent | (word_counts.keys() - singletons)),
        singletons,
    )


def _calibrate(
    model: ToxicityModel, sample: DataFrame, class_weights: Mapping[bool, float]
) -> ToxicityModel:
    """Grid-search midpoint and slope by likelihood, regularised towards their current values."""
    log_evidence = F.round(log1p(model.assess("text")["evidence"]), 2)
    histogram = (
        sample.select(log_evidence.alias("level"), "toxic")
        .groupBy("level", "toxic")
        .count()
    )
    bins, labels, counts = np.array(sorted(histogram.collect()), float).T
    weights = counts * np.where(labels, class_weights[True], class_weights[False])
    # The weights restore the true class proportions; normalise them to sum to the sample size.
    weights *= counts.sum() / weights.sum()

    def compute_loss(candidate: ToxicityModel) -> float:
        margin = np.tanh((2 * labels - 1) * candidate.log_odds(np.expm1(bins)) / 2)
        log_loss = -np.log((1 + (1 - 2 * LABEL_NOISE_RATE) * margin) / 2)
        log_ratios = np.log(
            [candidate.midpoint / model.midpoint, candidate.slope / model.slope]
        )
        return weights @ log_loss + np.square(log_ratios) @ (8, 2)

    grid = [
        replace(
            model,
            midpoint=model.midpoint * 2 ** (i / 4),
            slope=model.slope * 2 ** (j / 2),
        )
        for i in range(-8, 21)
        for j in range(-6, 5)
    ]
    return min(grid, key=compute_loss)


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return in_fold(5, 0)


def fit_corpus_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on the labels in `data_dir`, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_corpus_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        size("hits").alias("hits"),
    )
