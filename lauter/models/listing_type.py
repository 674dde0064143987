"""Predict a listing's type from its name tokens and which of its fields are populated."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.functions.flags import all_non_empty
from lauter.functions.text import empty_to_null, strip_spaces
from lauter.models.holdout import role, get_training_rows
from lauter.scratch import materialize

# All tokens are used. Feature hashing fixes the weights per label regardless of vocabulary size.
N_FEATURES = 2**14
SMOOTHING = 0.1


def _feature_tokens() -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    attributes = {
        "position": F.col("has_geolocation"),
        "website": F.col("has_website"),
        "phone": all_non_empty("phone"),
        "address": all_non_empty("address"),
        "ending": F.try_element_at(words, F.lit(-1)),
    }
    attribute_tokens = F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in attributes.items())
    )
    return F.array_union(words, attribute_tokens)


def predict_types(listings: DataFrame) -> DataFrame:
    """Fit naive Bayes on the training rows and return a `predicted_type` for every row.

    `label` is the lowercased source type, and `confidence` is the predicted class probability.
    """
    label = empty_to_null(F.lower(strip_spaces("brewery_type")))
    examples = materialize(
        listings.select(
            "id",
            role("id", label.isNotNull()).alias("role"),
            label.alias("label"),
            _feature_tokens().alias("clues"),
        )
    )
    distinct_labels = get_training_rows(examples).select("label").distinct()
    labels = sorted(row.label for row in collect_bounded(distinct_labels))
    if not labels:
        return examples.drop("clues").withColumns(
            {
                "predicted_type": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )

    classes = F.lit(labels)
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=N_FEATURES
    )
    features_df = hashing_tf.transform(examples)
    label_index = F.array_position(classes, F.col("label")) - 1
    train_df = get_training_rows(features_df).withColumn("class_no", label_index)
    model = NaiveBayes(labelCol="class_no", smoothing=SMOOTHING).fit(train_df)
    return model.transform(features_df).select(
        "id",
        "role",
        "label",
        F.get(classes, F.col("prediction").cast("int")).alias("predicted_type"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
