"""Suggest new concept map entries with a classifier trained on the words in already mapped concept names."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
)

from ledgermill.schemas import METRICS, NUMERIC_TAG

# Suffixes removed during stemming, so that 'Operating' and 'Operations' share a stem.
SUFFIX_PATTERN = r"(?<=\p{L}{3})(?:ings?|ions?|ments?|ies|ed|s|y)\z"
SMOOTHING = 0.2


def extract_concept_stems(name: Column) -> Column:
    """Strip a concept name's prefix, split the rest into camel-case words and return their stems."""
    words = regexp_extract_all(
        substring_index(name, ":", -1), lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"), 0
    )
    return transform(
        words, lambda word: regexp_replace(lower(word), SUFFIX_PATTERN, "")
    )


def suggest_concept_fields(
    elements: DataFrame, concept_map: DataFrame, min_holdout_priority: int = 5
) -> DataFrame:
    """Predict the most likely metric and its probability for each unmapped numeric concept, using naive Bayes.

    Map entries with a priority of at least `min_holdout_priority` are held out from training. Their predictions are
    returned alongside `mapped_field`, so that the accuracy of the suggestions can be evaluated.
    """
    labels = concept_map.filter(col("field").isin(*METRICS))
    is_held_out = col("priority") >= min_holdout_priority
    numeric_concepts = (
        elements.filter(col("tag") == NUMERIC_TAG).select("name").dropna().distinct()
    )
    held_out = labels.filter(is_held_out).select(
        "name", col("field").alias("mapped_field")
    )
    candidates = held_out.unionByName(
        numeric_concepts.join(concept_map, "name", "left_anti"),
        allowMissingColumns=True,
    )

    # Add each metric's name as a training example, so that every class is represented even if the map is sparse.
    metric_names = elements.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(METRICS))).alias("field")
    )
    examples = (
        labels.filter(~is_held_out)
        .select("name", "field")
        .union(metric_names.select("field", "field"))
    )
    metrics = lit(list(METRICS))
    stems = extract_concept_stems(col("name"))
    training = examples.select(
        stems.alias("stems"), (array_position(metrics, col("field")) - 1).alias("label")
    )
    stages = [
        CountVectorizer(inputCol="stems", outputCol="features", binary=True),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(training)
        .transform(candidates.withColumn("stems", stems))
    )

    # Round away floating-point noise from the summation order, so that ties are broken deterministically.
    probabilities = transform(
        vector_to_array("probability"), lambda probability: F.round(probability, 9)
    )
    best_index = array_position("chances", array_max("chances")).cast("int")
    return predictions.withColumn("chances", probabilities).select(
        "name",
        "mapped_field",
        element_at(metrics, best_index).alias("suggested_field"),
        array_max("chances").alias("confidence"),
    )
