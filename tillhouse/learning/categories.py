"""Predict missing product categories from name, description and price.

Each feature, such as a description token, votes for its most frequent category, weighted by its
log lift. Votes are stored in a table that is joined to the features, so there is no limit on
vocabulary size or category count, and the model does not have to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import StarFolder

Weighting = tuple[float, ...]

# Natural keys are hashes, so these leading digits hold out 3/16 of the labelled products.
TEST_KEY_DIGITS = ("0", "1", "2")
IS_VALIDATION = "pmod(xxhash64(product_key), 4) = 0"

# Feature fields and their candidate weightings. The first weighting is the baseline, which uses
# only the last word of the name; it also wins ties.
FEATURE_FIELDS = ("noun", "name", "description", "price")
CANDIDATE_WEIGHTINGS = (
    (1, 0, 0, 0),
    (1, 0, 0, 1),
    (1, 0.25, 0.06, 0.25),
    (1, 0.25, 0.25, 0.25),
    (1, 1, 0, 1),
    (1, 0, 1, 1),
    (1, 1, 1, 1),
)
# Pseudocount of products that smooths each feature's category distribution towards the priors.
PRIOR_PRODUCTS = 3
MIN_VOTE_STRENGTH = 1e-6
PRICE_BANDS_PER_DOUBLING = 2


def proposed_categories(products: DataFrame) -> DataFrame:
    """Return each product's dataset split (``role``) and predicted lowercase category.

    Votes and weights are fitted on the 'train' split only, so the 'test' split estimates accuracy
    on the 'unlabelled' products. A product with no known features falls back to the most frequent
    category. Ties are broken by ascending category name.
    """
    examples = products.selectExpr(
        "product_key",
        "lower(product_category_name) AS category",
        f"""CASE WHEN product_category_name IS NULL THEN 'unlabelled'
                 WHEN left(product_natural_key, 1) IN {TEST_KEY_DIGITS} THEN 'test'
                 ELSE 'train' END AS role""",
        f"{_build_features_expr()} AS clues",
    )
    examples = materialize(examples, "examples")
    train = examples.filter("role = 'train'")
    most_frequent = (
        train.groupBy("category").count().orderBy(F.desc("count"), "category").first()
    )
    fallback = F.lit(most_frequent and most_frequent.category).cast("string")
    predictions = _predict_by_weighted_vote(
        examples, _compute_feature_votes(train), [_select_best_weighting(train)]
    )
    return examples.join(predictions, "product_key", "left").select(
        "product_key",
        "role",
        F.coalesce("elected_0", fallback).alias("predicted_category"),
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`proposed_categories` on the product dimension in ``data_dir``."""
    return proposed_categories(StarFolder(spark, data_dir)["dim_product"])


def _select_best_weighting(train: DataFrame) -> Weighting:
    """Return the most accurate weighting on a 25% validation split, training on the rest."""
    validation = train.filter(IS_VALIDATION)
    predictions = _predict_by_weighted_vote(
        validation,
        _compute_feature_votes(train.filter(f"NOT {IS_VALIDATION}")),
        CANDIDATE_WEIGHTINGS,
    )
    count_exprs = (
        f"count_if(elected_{i} = category)" for i in range(len(CANDIDATE_WEIGHTINGS))
    )
    correct_counts = (
        validation.join(predictions, "product_key").selectExpr(*count_exprs).first()
    )
    return CANDIDATE_WEIGHTINGS[correct_counts.index(max(correct_counts))]


def _compute_feature_votes(labelled: DataFrame) -> DataFrame:
    """Return each feature's most frequent category (``candidate``) and log lift (``strength``)."""
    product_count = labelled.select(F.count("*")).scalar()
    priors = labelled.groupBy(F.col("category").alias("candidate")).count()
    priors = priors.select("candidate", (F.col("count") / product_count).alias("share"))
    top_categories = (
        labelled.select("category", F.inline("clues"))
        .groupBy("field", "token", "category")
        .count()
        .groupBy("field", "token")
        .agg(
            F.expr("min_by(category, struct(-count, category)) AS candidate"),
            F.expr("max(count) AS agreeing"),
            F.expr("sum(count) AS seen"),
        )
    )
    lift = f"(agreeing / share + {PRIOR_PRODUCTS}) / (seen + {PRIOR_PRODUCTS})"
    strength = (
        f"CAST(greatest(ln({lift}), {MIN_VOTE_STRENGTH}) AS decimal(8,6)) AS strength"
    )
    votes = join_lookups(
        top_categories, [Lookup(priors, ["candidate"])], ["token"], costly_rows=True
    )
    return materialize(
        votes.selectExpr("field", "token", "candidate", strength), "votes"
    )


def _predict_by_weighted_vote(
    products: DataFrame, votes: DataFrame, weightings: Sequence[Weighting]
) -> DataFrame:
    """Predict each product's category per weighting as ``elected_<n>``; null if it has no votes."""

    def build_prediction_expr(weights: Weighting) -> str:
        score = " + ".join(
            f"{weight} * {field}" for weight, field in zip(weights, FEATURE_FIELDS)
        )
        return f"min_by(candidate, struct(-({score}), candidate)) FILTER (WHERE {score} > 0)"

    features = products.select("product_key", F.inline("clues"))
    return (
        join_lookups(
            features, [Lookup(votes, ["field", "token"])], spread_by=["product_key"]
        )
        .groupBy("product_key", "candidate")
        .agg(
            *(
                F.expr(f"sum(if(field = '{field}', strength, 0)) AS {field}")
                for field in FEATURE_FIELDS
            )
        )
        .groupBy("product_key")
        .agg(
            *(
                F.expr(f"{build_prediction_expr(weighting)} AS elected_{i}")
                for i, weighting in enumerate(weightings)
            )
        )
    )


def _build_features_expr() -> str:
    """Return SQL for a product's distinct features as an array of (field, token) structs."""

    def tokenize(column: str) -> str:
        return rf"regexp_extract_all(lower(coalesce({column}, '')), r'[\p{{L}}\p{{N}}]+', 0)"

    token_exprs = {
        "noun": "array(lower(substring_index(product_name, ' ', -1)))",
        "name": tokenize("product_name"),
        "description": tokenize("product_description"),
        "price": f"array(string(floor({PRICE_BANDS_PER_DOUBLING} * log2(product_price))))",
    }
    feature_exprs = (
        f"transform(array_compact({token_exprs[field]}), token -> struct('{field}' AS field, token))"
        for field in FEATURE_FIELDS
    )
    return f"array_distinct(concat({', '.join(feature_exprs)}))"
