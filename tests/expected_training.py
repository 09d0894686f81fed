"""Expected output of each training job for a data directory, computed with dense NumPy arrays."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import numpy as np

from tests.by_hand import (
    archived,
    run_gradient_descent,
    hashed,
    read_live_impressions,
    mean_loss,
    onehot,
    splits,
    read_stored_model,
)
from tests.support import read_rows


def onehot_weights(data_dir, iterations):
    train = onehot(splits(archived(data_dir))[0])
    model = run_gradient_descent(train, iterations)
    weights = [*model.weights.items(), ((-1, ""), model.intercept)]
    return [(*pair, weight, model.iterations) for pair, weight in weights if train]


def lowest_onehot_weights(data_dir, iterations):
    weights = sorted(
        (w, f, v) for f, v, w, _ in onehot_weights(data_dir, iterations) if f >= 0
    )
    return [(rank, f, v, w) for rank, (w, f, v) in enumerate(weights[:5], 1)]


def onehot_losses(data_dir, iterations):
    train, validation, _ = map(onehot, splits(archived(data_dir)))
    if not train:
        return []
    model = run_gradient_descent(train, iterations)
    base_rate = np.mean([label for label, _ in train])
    return [
        (
            name,
            len(x),
            float(model.probabilities(x).sum()),
            model.loss(x),
            mean_loss(base_rate, x),
        )
        for name, x in (("train", train), ("validation", validation))
        if x
    ]


def experiment_report(data_dir, iterations):
    losses = {row[0]: (row[4], row[3]) for row in onehot_losses(data_dir, iterations)}
    split_rows = splits(archived(data_dir))
    vocab = {pair for row in split_rows[0] for pair in row.pairs}
    return [
        (
            rows[0].split,
            len(rows),
            *losses.get(rows[0].split, (None, None)),
            (
                np.mean([len(vocab & {*row.pairs}) for row in rows]) / len(vocab)
                if vocab
                else None
            ),
            sum(len(vector) for _, vector in hashed(rows)) / len(rows) / 32768,
        )
        for rows in split_rows
        if rows and split_rows[0]
    ]


def hashed_weights(data_dir, iterations):
    train = hashed(splits(archived(data_dir))[0])
    model = run_gradient_descent(train, iterations)
    weights = [*model.weights.items(), (-1, model.intercept)]
    return [(idx, weight, model.iterations) for idx, weight in weights if train]


def training_curve(data_dir, iterations):
    train, validation, _ = map(hashed, splits(archived(data_dir)))
    models = [run_gradient_descent(train, 1)]
    for _ in range(1, run_gradient_descent(train, iterations).iterations):
        models.append(run_gradient_descent(train, 1, start=models[-1]))
    return [(m.iterations, m.loss(train), m.loss(validation)) for m in models if train]


def refreshed_weights(data_dir, iterations):
    examples = hashed(read_live_impressions(data_dir))
    stored_model = read_stored_model(data_dir)
    model = run_gradient_descent(
        examples, min(iterations, 10), step=1.0, tolerance=0.0, start=stored_model
    )
    return [*model.weights.items(), (-1, model.intercept)]


def daily_learning(data_dir, _=None):
    rows_by_day = defaultdict(list)
    for row in read_live_impressions(data_dir):
        rows_by_day[row.moment.date()].append(row)
    model, history = read_stored_model(data_dir), []
    for day, rows in sorted(rows_by_day.items()):
        loss = model.loss(hashed(rows))
        model = run_gradient_descent(hashed(rows), 1, step=1.0, start=model)
        norm = float(np.linalg.norm(list(model.weights.values())))
        history.append((day, len(rows), loss, model.intercept, norm))
    return history


def observation_weights(data_dir, iterations):
    entries = read_rows(data_dir, "feature_dictionaries")
    index = {(f, v): idx for name, f, v, idx in entries if name == "traits"}
    examples = []
    for _, label, features in read_rows(data_dir, "observations"):
        pairs = {
            (pair["feature_id"], pair["value"] or "") for pair in features or [] if pair
        }
        if label in (0, 1):
            examples.append(
                (label, Counter({index[pair] for pair in pairs if pair in index}))
            )
    model = run_gradient_descent(examples, iterations)
    weights = {idx: model.weights.get(idx, 0.0) for idx in index.values()} | {
        None: model.intercept
    }
    return [
        (idx, weight, model.iterations) for idx, weight in weights.items() if examples
    ]


def tuning_results(data_dir, iterations):
    train, validation, test = map(hashed, splits(archived(data_dir)))
    if not (train and validation and test):
        return []
    grid = product((1.0, 10.0), (1e-6, 1e-3))
    models = {
        params: run_gradient_descent(train, iterations, *params) for params in grid
    }
    best_params = min(models, key=lambda params: models[params].loss(validation))
    return [
        (
            *params,
            model.loss(validation),
            model.loss(test) if params == best_params else None,
        )
        for params, model in models.items()
    ]


def encoder_losses(data_dir, iterations):
    train, validation, _ = splits(archived(data_dir))
    vocab_size = len({pair for row in train for pair in row.pairs})
    encodings = [("onehot", vocab_size, onehot(train), onehot(validation))]
    for width in (2**10, 2**15, 2**20):
        encodings.append(
            ("hashed", width, hashed(train, width), hashed(validation, width))
        )
    return [
        (
            encoder,
            width,
            *map(run_gradient_descent(examples[0], iterations).loss, examples),
        )
        for encoder, width, *examples in encodings
        if train and validation
    ]


def fold_losses(data_dir, iterations):
    rows, results = archived(data_dir), []
    for fold in {row.fold for row in rows}:
        holdout = hashed([row for row in rows if row.fold == fold])
        train = hashed([row for row in rows if row.fold != fold])
        if train:
            results.append(
                (
                    fold,
                    len(holdout),
                    run_gradient_descent(train, iterations).loss(holdout),
                )
            )
    return results


def site_summaries(data_dir, iterations):
    rows_by_site, results = defaultdict(list), []
    for row in archived(data_dir):
        rows_by_site[row.site].append(row)
    for site, rows in rows_by_site.items():
        train, validation, _ = map(onehot, splits(rows))
        if site is not None and train:
            model = run_gradient_descent(train, iterations)
            results.append(
                (
                    site,
                    len(train),
                    model.iterations,
                    model.intercept,
                    model.loss(validation),
                )
            )
    return results


def site_predictions(data_dir, iterations):
    train, _, test = splits(archived(data_dir))
    results = []
    for site in {row.site for row in test}:
        site_train = onehot(
            [row for row in train if row.site == site and site is not None]
        )
        rows = [row for row in test if row.site == site]
        probs = (
            run_gradient_descent(site_train, iterations)
            .probabilities(onehot(rows))
            .tolist()
        )
        results += [
            (r.id, site, r.label, p if site_train else None)
            for r, p in zip(rows, probs)
        ]
    return results


def penalty_results(data_dir, iterations):
    train, validation, _ = map(onehot, splits(archived(data_dir)))
    models = {("none", 0.0): run_gradient_descent(train, iterations, penalty=0.0)}
    for strength in (1e-6, 1e-3):
        models["l1", strength] = run_gradient_descent(
            train, iterations, penalty=0.0, lasso=strength
        )
        models["l2", strength] = run_gradient_descent(
            train, iterations, penalty=strength
        )
    return [
        (
            *params,
            model.intercept,
            sum(map(bool, model.weights.values())),
            model.loss(validation),
        )
        for params, model in models.items()
        if train
    ]


def weekly_backtest(data_dir, iterations):
    rows_by_week = defaultdict(list)
    for row in archived(data_dir):
        if row.moment:
            rows_by_week[row.moment.date() - timedelta(row.moment.weekday())].append(
                row
            )
    results = []
    for train_week, test_week in combinations(sorted(rows_by_week), 2):
        model, rows = (
            run_gradient_descent(onehot(rows_by_week[train_week]), iterations),
            rows_by_week[test_week],
        )
        n_unseen = sum(pair not in model.weights for row in rows for pair in row.pairs)
        results.append(
            (train_week, test_week, len(rows), n_unseen, model.loss(onehot(rows)))
        )
    return results


def staged_predictions(data_dir, iterations):
    rows = archived(data_dir)
    train = splits(archived(data_dir))[0]
    encoder_probs = [
        run_gradient_descent(encode(train), iterations)
        .probabilities(encode(rows))
        .tolist()
        for encode in (onehot, hashed)
    ]
    return [
        (row.id, row.split, row.label, *probs)
        for row, *probs in zip(rows, *encoder_probs)
        if train
    ]
