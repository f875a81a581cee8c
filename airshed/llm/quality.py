"""A text-quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning needs no negative examples.  With the share ``p``
of good documents in the corpus, the risk over bad documents is that over all
documents less ``p`` times that over the good ones.  On a sample this estimate
can fall below zero, which means overfitting; the fit then steps back instead
of following it further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import texts

FEATURES = [
    "log_words", "upper", "digits", "marks", "symbols", "non_ascii", "word_length", "long_words", "distinct_words",
    "distinct_pairs", "same_as_last", "common_word", "bare_words", "lines_per_word", "distinct_lines", "line_ends", "capital_starts",
]


def text_features(text: str | None) -> list[float]:
    """Shares and means over a whole text that hold for any language; zeros without words."""
    import numpy as np

    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "surrogatepass")
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = max(1, len(data) - count[9:14].sum() - count[32])
    marks = sum(count[ord(c)] for c in ".,;:'\"()-?")
    ascii_marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    _, ids = np.unique(np.fromiter(map(hash, words), np.int64, n), return_inverse=True)
    kinds = np.bincount(ids)
    pairs = len(np.unique(ids[1:] * n + ids[:-1])) if n > 1 else 1
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in text.split("\n") if line]
    return [
        float(np.log1p(n)),
        count[65:91].sum() / letters,
        count[48:58].sum() / letters,
        marks / letters,
        (ascii_marks - marks) / letters,
        count[128:].sum() / letters,
        lengths.mean() / 10,
        (lengths > 15).mean(),
        len(kinds) / n**0.8,
        pairs / max(1, n - 1),
        (ids[1:] == ids[:-1]).mean() if n > 1 else 0.0,
        kinds.max() / n,
        sum(map(str.isalpha, words)) / n,
        len(lines) / n,
        len(set(lines)) / max(1, len(lines)),
        sum(line[-1] in ".!?" for line in lines) / max(1, len(lines)),
        sum(map(str.istitle, words)) / n,
    ]


def expand(features, centre, scale):
    """Standardised features, their squares and a constant."""
    import numpy as np

    z = np.clip((np.asarray(features, np.float64) - centre) / scale, -5, 5)
    return np.hstack([z, z * z, np.ones((len(z), 1))])


def losses(x, weights):
    """Sum, slope and curvature of the loss of calling every row of ``x`` bad."""
    import numpy as np

    at = x @ weights
    chance = 1 / (1 + np.exp(-np.clip(at, -30, 30)))
    return np.logaddexp(0, at).sum(), chance @ x, (x * (chance * (1 - chance))[:, None]).T @ x


def fit_positive_unlabelled(positive, unlabelled, prior: float, steps: int = 20, decay: float = 3e-3):
    """Weights of a logistic scorer that minimise the non-negative positive-unlabelled risk.

    ``positive`` is an expanded feature matrix.  ``unlabelled`` maps weights to
    the mean of ``losses`` over all unlabelled rows.  For the logistic loss the
    risk over good documents less their part of the risk over bad ones is linear,
    so the whole is convex and Newton's method needs few steps.  A step after
    which the estimated risk over bad documents is negative, or the whole has not
    fallen, is halved.
    """
    import numpy as np

    pull = prior * positive.mean(0)

    def risk(weights):
        loss, slope, curve = unlabelled(weights)
        bad = loss - prior * losses(positive, weights)[0] / len(positive)
        whole = loss - pull @ weights + decay / 2 * weights @ weights
        return bad, whole, slope - pull + decay * weights, curve + decay * np.eye(len(weights))

    weights = np.zeros(positive.shape[1])
    _, best, slope, curve = risk(weights)
    step = -np.linalg.solve(curve, slope)
    for _ in range(steps):
        bad, whole, new_slope, new_curve = risk(weights + step)
        if bad < 0 or whole > best:
            step = step / 2
        else:
            weights, gain, best = weights + step, best - whole, whole
            step = -np.linalg.solve(new_curve, new_slope)
            if gain < 1e-5:
                break
        if np.abs(step).max() < 1e-2:
            break
    return weights


def document_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``features`` of every row with an id."""

    def run(frames):
        for frame in frames:
            texts = frame.pop("text")
            yield frame.assign(features=[text_features(t if isinstance(t, str) else None) for t in texts])

    return texts(docs, id_col, text_col).mapInPandas(run, "doc long, features array<double>")


def mean_losses(known: DataFrame, centre, scale):
    """A function from weights to the mean of ``losses`` over all rows of ``known``."""
    import numpy as np
    import pandas as pd

    width = 2 * len(FEATURES) + 1

    def at(weights):
        def run(frames):
            total, rows = np.zeros(1 + width + width * width), 0
            for frame in frames:
                for first in range(0, len(frame), 4_096):
                    x = expand(np.stack(frame["features"].iloc[first : first + 4_096]), centre, scale)
                    total += np.concatenate([np.ravel(part) for part in losses(x, weights)])
                    rows += len(x)
            yield pd.DataFrame({"place": np.arange(len(total) + 1), "part": [*total, rows]})

        parts = known.select("features").mapInPandas(run, "place int, part double")
        *sums, rows = [r[1] for r in parts.groupBy("place").agg(F.sum("part")).orderBy("place").collect()]
        means = np.array(sums) / rows
        return means[0], means[1 : width + 1], means[width + 1 :].reshape(width, width)

    return at


def score_quality(features: DataFrame, labels: DataFrame, max_rows: int = 20_000, margin: float = 0.02) -> DataFrame:
    """``doc`` and ``score`` (0 to 1, higher is better) of every row of ``features``.

    ``features`` holds ``doc``, ``features`` and ``learn``, false where a row must
    not be learned from.  ``labels`` holds ``doc`` and ``good`` (1 or 0; other
    rows are ignored).  Good documents are the trusted positives.  The share of
    good ones among the labels, less ``margin``, is the class prior: too high a
    prior makes good text look bad, too low a one costs little.

    All rows that may be learned from are the unlabelled text: each step of the
    fit is one aggregate over them.  Of the labelled positives about ``max_rows``
    are used, picked by a hash of the id.  Repeated rows count as often as they
    occur and get equal scores.  Without positives every score is 0.5.
    """
    import numpy as np

    known = features.where("learn")
    labelled = labels.where("good in (0, 1)").join(known.select("doc").distinct(), "doc", "left_semi")
    prior, n_good = labelled.agg(F.avg("good"), F.sum("good")).first()
    if not prior:
        return features.select("doc", F.lit(0.5).alias("score"))
    chosen = labelled.where("good = 1").select("doc").distinct()
    if n_good > max_rows:
        chosen = chosen.where(F.pmod(F.xxhash64("doc"), F.lit(1 << 30)) < int(max_rows / n_good * (1 << 30)))
    positive = np.stack(known.join(chosen, "doc", "left_semi").select("features").toPandas()["features"])
    moments = known.agg(*[f(F.col("features")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(FEATURES))]).first()
    centre, spread = np.array(moments, np.float64).reshape(2, -1)
    scale = spread + 1e-6
    weights = fit_positive_unlabelled(expand(positive, centre, scale), mean_losses(known, centre, scale), max(float(prior) - margin, margin))

    def run(frames):
        for frame in frames:
            values = np.stack(frame.pop("features")) if len(frame) else np.zeros((0, len(FEATURES)))
            yield frame.assign(score=1 / (1 + np.exp(-np.clip(expand(values, centre, scale) @ weights, -30, 30))))

    return features.select("doc", "features").mapInPandas(run, "doc long, score double")
