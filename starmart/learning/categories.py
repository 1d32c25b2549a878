"""Predicts product categories from names and descriptions with naive Bayes.

The model is a table with one row per word, so the vocabulary scales with the catalogue and even
words that occur only once contribute to predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.session import materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def predict_categories(training_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``products``, chosen from the categories in ``training_df``.

    It is null only if ``training_df`` has no labelled rows. Ties go to the category that sorts first.
    """
    word_weights, category_params = _train_naive_bayes(
        training_df.filter(F.col("prod_category").isNotNull())
    )
    keyed_products = products.withColumn(
        "_text", F.unhex(F.md5(F.array_join(_tokenize_product(), " ")))
    )
    words = keyed_products.select(
        "_text", F.explode(_tokenize_product()).alias("word")
    ).distinct()
    category_weights = (
        lookup_join(words, word_weights, "word")
        .select("_text", F.posexplode("votes").alias("place", "vote"))
        .groupBy("_text", "vote.category")
        .agg(
            F.sum("vote.weight").alias("weight"),
            F.count_if(F.col("place") == 0).alias("words"),
        )
    )
    candidates = (
        lookup_join(category_weights, category_params, "category")
        .groupBy("_text")
        .agg(
            F.sum("words").alias("known_words"),
            F.collect_list(F.struct("category", "weight", "prior", "word_cost")).alias(
                "options"
            ),
        )
    )

    def score_candidate(candidate: Column) -> Column:
        neg_log_posterior = (
            F.col("known_words") * candidate["word_cost"]
            - candidate["weight"]
            - candidate["prior"]
        )
        return F.struct(neg_log_posterior, candidate["category"].alias("category"))

    prediction = F.array_min(F.transform("options", score_candidate))["category"].alias(
        "predicted_category"
    )
    return lookup_join(
        keyed_products, candidates.select("_text", prediction), "_text", "left"
    ).drop("_text")


def _train_naive_bayes(training_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each word's weights (``votes``) in its categories, and the per-category parameters.

    With Laplace smoothing, a word's log-likelihood is its weight (0 if absent) minus ``word_cost``.
    """
    words = training_df.select(
        F.col("prod_category").alias("category"), F.explode(_tokenize_product())
    )
    word_counts = materialize(
        words.groupBy("category", F.col("col").alias("word")).count(), "counts"
    )
    category_weight = F.struct(
        "category", _fixed_point_log(F.col("count") + 1).alias("weight")
    )
    word_weights = materialize(
        word_counts.groupBy("word").agg(F.collect_list(category_weight).alias("votes")),
        "votes",
    )
    # Every product has the sentinel token, so a category's maximum word count is its product count.
    category_params = word_counts.groupBy("category").agg(
        _fixed_point_log(F.max("count")).alias("prior"),
        _fixed_point_log(F.sum("count") + word_weights.count()).alias("word_cost"),
    )
    return word_weights, materialize(category_params, "categories")


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm as an integer scaled by 1e9, so that sums are order-independent."""
    return (F.log(value) * 1e9).cast("long")


def _tokenize_product() -> Column:
    """Return prefixed name tokens, description tokens and a sentinel that prevents empty arrays.

    Tokens are deduplicated per product so that a long description cannot outweigh the name.
    """

    def extract_words(column_name: str) -> Column:
        return F.regexp_extract_all(
            F.lower(F.coalesce(column_name, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )

    name_tokens = F.transform(
        extract_words("prod_name"), lambda word: F.concat(F.lit("name:"), word)
    )
    return F.array_distinct(
        F.concat(F.array(F.lit("any:")), name_tokens, extract_words("prod_desc"))
    )
