"""Predict a product's category and price from the words in its name.

Both models are tables keyed by word. They are trained by aggregation and applied with a join, so
neither the vocabulary nor the set of categories has to fit on one machine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    struct,
    trim,
    try_divide,
    var_pop,
    when,
)

from quayside.functions.text import normalize_for_comparison
from quayside.functions.values import is_positive
from quayside.operators.joins import lookup_join
from quayside.operators.quantiles import medians
from quayside.operators.shaping import first_match
from quayside.storage.scratch import store

TRAIN = "train"

# Sentinel word added to every name. It provides the fallback prediction if no other word is known.
_ANY_NAME = ""

# Vote totals are rounded to this many decimals. Totals further apart than the margin cannot tie.
_VOTE_PRECISION = 9
_TIE_MARGIN = 2 * 10.0**-_VOTE_PRECISION

# Keeps the weights finite if all training prices are equal.
_MIN_VARIANCE = 1e-6


def _drop_blank_names(lake_df: DataFrame) -> DataFrame:
    return lake_df.filter(trim("p_name") != "")


def _words(names_df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct ``word`` in its name."""
    tokens = regexp_extract_all(lower("p_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return names_df.withColumn("word", explode(array_union(tokens, lit([_ANY_NAME]))))


def _with_train_test_split(
    names_df: DataFrame, label_col: str, test_from: datetime
) -> DataFrame:
    """Hold out names first seen at or after ``test_from`` to mimic unseen names in production."""
    holdout_rules = {
        "unlabelled": col(label_col).isNull(),
        "test": col("first_written") >= test_from,
    }
    return names_df.select(
        "p_name", label_col, first_match(holdout_rules, TRAIN).alias("data_split")
    )


def build_category_examples(lake_df: DataFrame, test_from: datetime) -> DataFrame:
    """Return each name with its most frequent category, lowercased, and its ``data_split``."""
    category = col("category")
    sort_key = when(category.isNotNull(), struct(-col("n_rows"), category))
    names_df = (
        _drop_blank_names(lake_df)
        .groupBy(
            "p_name", normalize_for_comparison(col("p_category")).alias("category")
        )
        .agg(count("*").alias("n_rows"), F.min("written_at").alias("first_written"))
        .groupBy("p_name")
        .agg(
            F.min(sort_key)["category"].alias("known_category"),
            F.min("first_written").alias("first_written"),
        )
    )
    return _with_train_test_split(names_df, "known_category", test_from)


def train_category_model(examples_df: DataFrame) -> DataFrame:
    """Learn each ``word``'s ``votes``: a ``weight`` for every ``category`` it makes more likely.

    The weight measures how far the word raises the category's probability from its prior toward
    1, so words that occur everywhere, such as sizes, do not favour large categories.
    """
    n = col("n")
    is_overall = col("word") == _ANY_NAME
    counts = store(
        _words(examples_df)
        .groupBy("word", col("known_category").alias("category"))
        .agg(count("*").alias("n")),
        n_names=F.sum(when(is_overall, n)),
        commonest=F.min(when(is_overall, struct(-n, "category")))["category"],
    )
    priors_df = counts.rows.filter(is_overall).select(
        "category", (n / lit(counts.figures["n_names"])).alias("overall")
    )
    word_totals_df = counts.rows.groupBy("word").agg(F.sum(n).alias("n_word"))
    stats_df = lookup_join(
        lookup_join(counts.rows, word_totals_df, ["word"]), priors_df, ["category"]
    )
    lift = try_divide(n / (col("n_word") + 1) - col("overall"), 1 - col("overall"))
    is_fallback = is_overall & (col("category") == lit(counts.figures["commonest"]))
    vote = struct("category", greatest(lift, lit(0.0)).alias("weight"))
    votes_df = stats_df.filter((lift > 0) | is_fallback)
    return votes_df.groupBy("word").agg(collect_list(vote).alias("votes"))


def _weight_bucket(weight_col: str) -> Column:
    """Return the log-scale bucket of a weight, ``floor(-log2(weight))``."""
    return floor(-log2(greatest(weight_col, lit(_TIE_MARGIN))))


def _get_candidate_votes(names_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return, for each ``_name``, every vote for a ``category`` that can win or tie.

    The winning total is at least the name's maximum vote weight, so one of the winner's votes must
    reach that weight divided by the number of words. Only the weight buckets down to this threshold
    are searched for candidates. A common word's long tail of low-weight votes for rare categories
    is therefore joined only where it can affect the result.
    """
    votes = store(model_df.select("word", inline("votes")))
    max_weights_df = model_df.select(
        "word", array_max("votes.weight").alias("strongest")
    )
    known_words_df = store(
        lookup_join(
            _words(names_df).select("_name", "word"), max_weights_df, ["word"], "inner"
        )
        .groupBy("_name")
        .agg(
            collect_list(struct("word", "strongest")).alias("words"),
            ((F.max("strongest") - _TIE_MARGIN) / count("*")).alias("bar"),
        )
    ).rows
    search_buckets_df = (
        known_words_df.select("_name", "bar", inline("words"))
        .filter(col("strongest") >= col("bar"))
        .withColumn(
            "band",
            explode(sequence(_weight_bucket("strongest"), _weight_bucket("bar"))),
        )
    )
    bucketed_votes = votes.same_size(
        votes.rows.withColumn("band", _weight_bucket("weight"))
    )
    candidates_df = store(
        lookup_join(search_buckets_df, bucketed_votes, ["word", "band"], "inner")
        .filter(col("weight") >= col("bar"))
        .select("_name", "category")
        .distinct()
    ).rows
    lookup_keys_df = candidates_df.join(known_words_df.hint("merge"), "_name").select(
        "_name", "category", explode("words.word").alias("word")
    )
    return lookup_join(lookup_keys_df, votes, ["word", "category"], "inner")


def predict_categories(names_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to rows with distinct names; it is null if the model is empty."""
    distinct_df = names_df.dropna(subset="p_name").distinct()
    # Use a surrogate key to avoid shuffling an arbitrarily long name with each word and vote.
    keyed_df = store(
        distinct_df.withColumn("_name", monotonically_increasing_id())
    ).rows
    predictions_df = (
        _get_candidate_votes(keyed_df, model_df)
        .groupBy("_name", "category")
        .agg(F.round(F.sum("weight"), _VOTE_PRECISION).alias("votes"))
        .groupBy("_name")
        .agg(
            F.min(struct(-col("votes"), "category"))["category"].alias(
                "predicted_category"
            )
        )
    )
    return keyed_df.join(predictions_df.hint("merge"), "_name", "left").drop("_name")


def build_price_examples(lake_df: DataFrame, test_from: datetime) -> DataFrame:
    """Return each name with the median of its positive prices, and its ``data_split``."""
    named_df = _drop_blank_names(lake_df)
    medians_df = medians(
        named_df.filter(is_positive(col("p_price"))), ["p_name"], "p_price"
    )
    names_df = (
        named_df.groupBy("p_name")
        .agg(F.min("written_at").alias("first_written"))
        .join(
            medians_df.select("p_name", col("median").alias("known_price")),
            "p_name",
            "left",
        )
    )
    return _with_train_test_split(names_df, "known_price", test_from)


def train_price_model(examples_df: DataFrame) -> DataFrame:
    """Learn each ``word``'s mean ``log_price`` and a ``weight`` that decreases with its variance.

    Each word's variance is shrunk toward the global variance, so that a rare word is not
    overweighted just because its few prices agree.
    """
    log_price = log("known_price")
    global_variance = max(
        examples_df.agg(var_pop(log_price)).first()[0] or 0, _MIN_VARIANCE
    )
    variance = (var_pop(log_price) * count("*") + global_variance) / (count("*") + 1)
    return (
        _words(examples_df)
        .groupBy("word")
        .agg(
            avg(log_price).alias("log_price"),
            F.pow(global_variance / variance, 2).alias("weight"),
        )
    )


def predict_prices(names_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to rows with distinct names; it is null if the model is empty."""
    weighted_mean = F.sum(col("weight") * col("log_price")) / F.sum("weight")
    return (
        lookup_join(_words(names_df), model_df, ["word"])
        .groupBy(*names_df.columns)
        .agg(exp(weighted_mean).alias("predicted_price"))
    )
