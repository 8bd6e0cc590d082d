"""Predict the error code of a fault from its message text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
)

from sitesync.catalog import LOG_EXCEPTIONS
from sitesync.operators.joins import lookup_join
from sitesync.sources.store import open_store
from sitesync.sources.tables import read_site_table
from sitesync.sources.workspace import materialize

# Most word/code pairs never occur, so add-one smoothing would overwhelm the counts of rare codes.
_SMOOTHING = 0.01
_HOLDOUT_MODULUS = 5


def classify_error_codes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict an error code for the machine faults that have none.

    Every fifth id is held out from training and also scored, so that accuracy can be evaluated.
    The model is saved as the tables ``codes`` and ``words``.
    """
    examples = materialize(
        read_site_table(spark, data_dir, LOG_EXCEPTIONS)
        .filter(col("id").isNotNull() & (col("message_string") != ""))
        .select("source_site", "id", "message_string", "error_code")
        .distinct()
    )
    is_training = col("error_code").isNotNull() & (col("id") % _HOLDOUT_MODULUS != 0)
    training_df = examples.filter(is_training)
    scoring_df = examples.filter(~is_training)
    store = open_store(spark, output_dir, "error-code-model")
    store.commit(replace=fit(training_df))
    return predict(store.read("codes"), store.read("words"), scoring_df)


def fit(examples: DataFrame) -> dict[str, DataFrame]:
    """Fit a Naive Bayes model that predicts ``error_code`` from the words of ``message_string``.

    Returns two tables, neither of which is collected to the driver. ``codes`` has each code's log
    prior and its log likelihood for an unseen word. ``words`` has the log-likelihood ``gain`` over
    that baseline for each word seen with the code.
    """
    labelled = examples.select(col("error_code").alias("code"), _words().alias("words"))
    occurrences = labelled.select("code", explode("words").alias("word"))
    word_counts = materialize(occurrences.groupBy("code", "word").count())
    vocab_size = word_counts.select("word").distinct().count()
    smoothed_total = F.sum(size("words")) + _SMOOTHING * (vocab_size + 1)
    codes = labelled.groupBy("code").agg(
        log(count("*")).alias("prior"), log(_SMOOTHING / smoothed_total).alias("unseen")
    )
    gain = log1p(col("count") / _SMOOTHING).alias("gain")
    return {"codes": codes, "words": word_counts.select("word", "code", gain)}


def predict(codes: DataFrame, words: DataFrame, faults: DataFrame) -> DataFrame:
    """Add ``predicted_code``: the most likely code that shares a word with the message.

    Falls back to the most frequent code if there is none. Messages mostly differ only in their
    numbers, so each distinct set of words is scored once.
    """
    word_set_hash = sha2(array_join(_words(), " "), 256).alias("wording")
    word_sets = faults.select(word_set_hash, _words().alias("words")).distinct()
    message_words = word_sets.select("wording", explode("words").alias("word"))
    known_words = materialize(
        lookup_join(
            message_words, words.select("word").distinct(), ["word"], "left_semi"
        )
    )
    gains = (
        lookup_join(known_words, words, ["word"], "inner")
        .groupBy("wording", "code")
        .sum("gain")
    )
    known_word_counts = known_words.groupBy("wording").count()
    candidates = lookup_join(gains, codes, ["code"], "inner").join(
        known_word_counts, "wording"
    )
    score = col("prior") + col("count") * col("unseen") + col("sum(gain)")
    best_codes = candidates.groupBy("wording").agg(
        F.max(struct(score, "code"))["code"].alias("code")
    )

    fallback_code = codes.agg(F.max(struct("prior", "code"))["code"]).scalar()
    predictions = lookup_join(
        faults.select("*", word_set_hash), best_codes, ["wording"]
    )
    return predictions.select(
        *faults.columns, coalesce("code", fallback_code).alias("predicted_code")
    )


def _words() -> Column:
    """Extract all words of the message, deduplicated so a long stack trace does not dominate."""
    words = regexp_extract_all(lower("message_string"), lit(r"\p{L}+"), 0)
    return sort_array(array_distinct(words))


JOBS = (classify_error_codes,)
