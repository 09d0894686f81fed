"""Predict click probabilities from a ``features`` column with linear models.

Each input row produces one output row for any model, whether or not the row has an id.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    forall,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from clickloom.functions.categories import bin_counters
from clickloom.functions.hashing import digest_bucket
from clickloom.functions.logistic import click_probability, log_loss
from clickloom.functions.vectors import array_literal, array_sum
from clickloom.limits import INLINE_WIDTH
from clickloom.model import HASHED, INTERCEPT_CATEGORY, ONEHOT, LinearModel
from clickloom.operators.dictionary import has_duplicate_indices
from clickloom.operators.features import (
    CATEGORY_KEY,
    transform_features,
    feature_count,
    feature_entries,
    passthrough_columns,
)
from clickloom.operators.hashing import with_digests
from clickloom.operators.long_form import (
    ITEM,
    PLACE,
    regroup_entries,
    row_sum,
    unnested,
)
from clickloom.operators.lookup import fits_broadcast, lookup
from clickloom.operators.metrics import with_loss
from clickloom.operators.onehot import lookup_categories, map_features_to_values
from clickloom.operators.vectors import dot
from clickloom.sources.workspace import checkpoint
from clickloom.tasks.buckets import BroadcastModels


def score(df: DataFrame, model: LinearModel) -> DataFrame:
    """Replace ``features`` with the predicted click ``probability``."""
    if model.encoder == ONEHOT:
        return score_onehot(df, model).drop("n_entries")
    return score_hashed(df, {"probability": model})


def score_with_models(df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return one ``probability`` per row and ``model_name``.

    The hashed models with the lowest ``binned_counters`` are scored in a single shared pass.
    """
    if not models:
        raise ValueError("there is no model to score with")
    hashed = {name: model for name, model in models.items() if model.encoder == HASHED}
    binning = min((model.binned_counters for model in hashed.values()), default=0)
    shared = {
        name: model
        for name, model in hashed.items()
        if model.binned_counters == binning
    }
    scored_dfs = [
        score(df, model).withColumn("model_name", lit(name))
        for name, model in models.items()
        if name not in shared
    ]
    if shared:
        columns = {name: f"_probability_{i}" for i, name in enumerate(shared)}
        scored = score_hashed(
            df, {columns[name]: model for name, model in shared.items()}
        )
        results = [
            struct(col(column).alias("probability"), lit(name).alias("model_name"))
            for name, column in columns.items()
        ]
        scored_dfs.append(
            scored.select(*passthrough_columns(df), inline(array(*results)))
        )
    return reduce(DataFrame.unionByName, scored_dfs)


def score_vectors(
    df: DataFrame, model: LinearModel, values_col: str | None = None
) -> DataFrame:
    """Like ``score``, for rows that are already encoded as vectors."""
    probability = click_probability(col("dot") + model.intercept)
    return (
        dot(df, model.weights, values_col)
        .withColumn("probability", probability)
        .drop("dot")
    )


def score_hashed(df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Replace ``features`` with one probability column per hashed model, hashing each key once.

    Narrow models are inlined in the query plan as array literals. If any model is wider, all
    weights are broadcast and share one lookup. Only weights over the broadcast limit require a
    shuffle.
    """
    if invalid := {model.encoder for model in models.values()} - {HASHED}:
        raise ValueError(
            f"features cannot be hashed for a model with encoder {invalid.pop()!r}"
        )
    binnings = {model.binned_counters for model in models.values()}
    if len(binnings) != 1:
        raise ValueError("models that share a pass must bin the same counters")
    binned = df.withColumn("features", bin_counters(col("features"), binnings.pop()))
    max_inline_width = INLINE_WIDTH.of(df.sparkSession)
    wide = {
        name: model for name, model in models.items() if model.width > max_inline_width
    }
    hashed = with_digests(binned)
    weight_dfs = [_bucket_weights(model) for model in wide.values()]
    narrow = [name for name in models if name not in wide]
    if wide and fits_broadcast(reduce(DataFrame.unionByName, weight_dfs)):
        # A narrow model returns null for a null feature value, even when scored with wide models.
        has_no_nulls = forall("digests", lambda digest: digest.isNotNull())
        dots = _with_broadcast_dot_products(hashed, models)
        dots = dots.withColumns(
            {name: when(has_no_nulls, col(name)) for name in narrow}
        )
    else:
        dots = hashed.withColumns(
            {name: _inline_dot_product(models[name]) for name in narrow}
        )
        dots = _with_wide_dot_products(dots, wide) if wide else dots
    return dots.select(
        *passthrough_columns(df),
        *(
            click_probability(col(name) + m.intercept).alias(name)
            for name, m in models.items()
        ),
    )


def _bucket_weights(model: LinearModel) -> DataFrame:
    return model.weights.select(col("idx").cast("long"), col("weight").cast("double"))


def _with_broadcast_dot_products(
    hashed: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Add a dot product column per model, all computed by a single Arrow UDF."""
    arrays = [
        (
            model.width,
            *(column.combine_chunks() for column in _bucket_weights(model).toArrow()),
        )
        for model in models.values()
    ]
    bc_models = BroadcastModels(hashed.sparkSession.sparkContext.broadcast(arrays))
    dots = hashed.withColumn(
        "_dots", arrow_udf(bc_models.dots_of, "array<double>")("digests")
    )
    return dots.withColumns({name: col("_dots")[i] for i, name in enumerate(models)})


def _inline_dot_product(model: LinearModel) -> Column:
    """Build a dot product with inlined weights. Collects at most ``width`` rows to the driver."""
    sparse = model.weights.filter(col("idx").between(0, model.width - 1)).toArrow()
    dense = np.zeros(model.width)
    dense[sparse["idx"].to_numpy()] = sparse["weight"].to_numpy()
    weights = array_literal(dense.tolist(), "double")
    return aggregate(
        "digests",
        lit(0.0),
        lambda acc, digest: acc + weights[digest_bucket(digest, model.width)],
    )


def _with_wide_dot_products(
    hashed: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Add each model's dot product in one lookup by offsetting indices into disjoint ranges."""
    row_cols = [name for name in hashed.columns if name != "digests"]
    index_arrays = []
    weight_dfs = []
    sums = []
    offset = 0
    for name, model in models.items():
        index_arrays.append(_offset_buckets(offset, model.width))
        weight_dfs.append(
            model.weights.select((col("idx") + offset).alias(ITEM), "weight")
        )
        weight = when(
            col(ITEM).between(offset, offset + model.width - 1), col("weight")
        )
        sums.append(row_sum(weight).alias(name))
        offset += model.width
    weights = reduce(DataFrame.unionByName, weight_dfs)
    indexed = hashed.select(*row_cols, concat(*index_arrays).alias("_slots"))
    entries = lookup(
        indexed, weights, [ITEM], "left", partial(unnested, items="_slots")
    )
    return regroup_entries(entries, row_cols, *sums)


def _offset_buckets(offset: int, width: int) -> Column:
    return transform(
        "digests", lambda digest: digest_bucket(digest, width).cast("long") + offset
    )


def score_onehot(df: DataFrame, model: LinearModel) -> DataFrame:
    """Replace ``features`` with ``n_entries`` (distinct indices matched) and ``probability``."""
    row_cols = passthrough_columns(df)
    weights = _category_weights(model)
    needs_dedup = has_duplicate_indices(model.dictionary)

    def build_scores(n_entries: Column, weight_sum: Column) -> tuple[Column, Column]:
        probability = click_probability(weight_sum + model.intercept)
        return n_entries.cast("int").alias("n_entries"), probability.alias(
            "probability"
        )

    matches = lookup_categories(df, weights, "idx", "weight")
    if matches is not None:
        known = array_compact(array_distinct(matches) if needs_dedup else matches)
        scores = build_scores(size("_known"), array_sum(col("_known.weight")))
        return df.withColumn("_known", known).select(*row_cols, *scores)
    entries = lookup(df, weights, CATEGORY_KEY, "left", feature_entries)
    is_known = col("idx").isNotNull()
    if needs_dedup:
        known = collect_set(when(is_known, struct("idx", "weight")))
        return regroup_entries(
            entries, row_cols, *build_scores(size(known), array_sum(known["weight"]))
        )
    n_known = row_sum(is_known.cast("int"))
    return regroup_entries(
        entries, row_cols, *build_scores(n_known, row_sum(col("weight")))
    )


def _category_weights(model: LinearModel) -> DataFrame:
    """Return the ``idx`` and ``weight`` (0 if missing) of each category in a one-hot model."""
    if model.encoder != ONEHOT:
        raise ValueError(
            f"expected a one-hot model, not one with encoder {model.encoder!r}"
        )
    # Drop the training frequencies, since they do not describe the rows being scored.
    dictionary = model.dictionary.select(*CATEGORY_KEY, "idx")
    weighted = dictionary.join(model.weights, "idx", "left")
    return checkpoint(weighted.withColumn("weight", zeroifnull("weight")))


def _with_feature_weights(df: DataFrame, model: LinearModel) -> DataFrame:
    """Replace ``features`` with ``entries`` of feature id and weight (0 for unknown categories)."""

    def build_entry(feature_id: Column, weight: Column) -> Column:
        weight = coalesce(weight, lit(0.0))
        return struct(feature_id.alias("feature_id"), weight.alias("weight"))

    row_cols = passthrough_columns(df)
    weights = _category_weights(model)
    matches = lookup_categories(df, weights, "weight")
    if matches is not None:
        feature_ids = transform_features(df, lambda feature_id, _: feature_id)
        entries = coalesce(
            zip_with(feature_ids, matches["weight"], build_entry), array()
        )
        return df.select(*row_cols, entries.alias("entries"))
    indexed = struct(
        PLACE, build_entry(col("feature_id"), col("weight")).alias("entry")
    )
    entries = collect_set(when(col("feature_id").isNotNull(), indexed))["entry"]
    weighted = lookup(df, weights, CATEGORY_KEY, "left", feature_entries)
    return regroup_entries(weighted, row_cols, entries.alias("entries"))


def score_per_group(df: DataFrame, coefficients: DataFrame, group: str) -> DataFrame:
    """Like ``score``, with a one-hot model per ``group``. Groups without a model score null.

    ``coefficients`` holds a ``weight`` per group and category, including ``INTERCEPT_CATEGORY``.
    ``n_unseen`` counts the row's features that have no weight in its group's model.
    """
    row_cols = passthrough_columns(df)
    join_keys = [group, *CATEGORY_KEY]
    is_intercept = col("feature_id") == INTERCEPT_CATEGORY[0]
    weights = coefficients.filter(~is_intercept).select(*join_keys, "weight")
    intercepts = coefficients.filter(is_intercept).select(
        group, col("weight").alias("intercept")
    )
    with_counts = df.withColumn("_n_features", feature_count(df))
    dots = map_features_to_values(with_counts, weights, "weight", [group]).select(
        *row_cols,
        array_sum(col("features")).alias("dot"),
        (col("_n_features") - size("features")).cast("long").alias("n_unseen"),
    )
    probability = click_probability(col("dot") + col("intercept")).alias("probability")
    return lookup(dots, intercepts, [group], "left").select(
        *row_cols, probability, "n_unseen"
    )


def ablate_features(df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute a one-hot model's mean log loss on labelled rows with and without each feature.

    Removing a feature only affects the rows that contain it, so one pass sums the loss deltas.
    A sentinel entry with a null feature id aggregates the baseline loss in the same pass.
    """
    sentinel = struct(
        lit(None).cast("int").alias("feature_id"), lit(0.0).alias("weight")
    )
    weighted = _with_feature_weights(df, model)
    margins = weighted.withColumns(
        {
            "margin": array_sum(col("entries.weight")) + model.intercept,
            "entries": array_append("entries", sentinel),
        }
    )
    is_sentinel = col("feature_id").isNull()
    loss_delta = log_loss(col("probability"), col("label")) - col("loss")
    sums = checkpoint(
        with_loss(margins.withColumn("probability", click_probability(col("margin"))))
        .select("label", "margin", "loss", inline_outer("entries"))
        .withColumn("probability", click_probability(col("margin") - col("weight")))
        .groupBy("feature_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum(when(is_sentinel, col("loss")).otherwise(loss_delta)).alias("total"),
        )
    )
    n_rows, total_loss = sums.filter(is_sentinel).select("n_rows", "total").first() or (
        1,
        0.0,
    )
    return sums.filter(~is_sentinel).select(
        "feature_id",
        lit(total_loss / n_rows).alias("full_loss"),
        ((col("total") + total_loss) / n_rows).alias("loss_without"),
    )
